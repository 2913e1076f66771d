"""Quality rules on word and line repetition, and on how well a public tokenizer fits a text.

The fertility rule encodes the whole text with a public vocabulary and measures characters per
token, the share of byte-fallback tokens and the entropy of the text's tokens. Each language
has a band for every measure; a text outside a band is rejected. Binary junk and encoding
damage fall back to bytes, repetition lowers the entropy, and symbols, random keys and fragments
of tables need too many tokens per character. How low good text goes differs little within a
language, so ``learn_bands`` takes the lower limits from all texts that are known to be good.

Measuring is the costly part. ``measured`` adds the measures to a table of texts; when that is
stored, learning the bands and judging by them read only numbers. Otherwise the good texts are
measured once more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import once_per_worker, read_table, stored, tokenizer_file
from tidemark.llm.piece_codec import UnitMemory, in_blocks, load_codec

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\v\f\r"
#: Share of the good texts that a lower limit may cut off.
CUT_OFF = 0.005
#: Decimals to which limits are learnt. Texts are counted by rounded measures, so that the counts
#: stay small however many texts there are.
LIMIT_DECIMALS = 3
#: Good texts that a language, and a length within it, needs for limits of its own.
LEAST_OF_LANGUAGE, LEAST_OF_LENGTH = 100, 40
#: Texts of 2048 tokens and more count as equally long.
MOST_BITS = 12


@dataclass(frozen=True)
class Band:
    """Accepted characters per token, highest byte-fallback share and lowest token entropy in bits.

    ``least_tokens``: a shorter text is too short to measure and passes. ``entropy_by_length``
    holds the lowest entropy for lengths (see ``length_class``) that have their own.
    """

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float
    least_tokens: int = 64
    entropy_by_length: dict[int, float] = field(default_factory=dict)


#: Bands by language code where no good texts are known; None holds for every other language.
#: They are wide: a vocabulary made mostly from English needs more tokens for other languages.
BANDS: dict[str | None, Band] = {
    "en": Band(1.5, 8.0, 0.15, 3.5),
    "de": Band(1.3, 8.0, 0.15, 3.5),
    "fr": Band(1.3, 8.0, 0.15, 3.5),
    "es": Band(1.3, 8.0, 0.15, 3.5),
    None: Band(0.4, 10.0, 0.6, 3.0),
}


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    ids = (ids ^ (ids >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + len(runs)]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.r_[order[1:][same], order[:-1][same]]
    covered = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(len(runs), bool)
    twice[starts] = True
    covered[: len(runs)] += twice
    covered[window : window + len(runs)] -= twice
    return int((np.cumsum(covered) > 0).sum())


def base_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated runs."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@once_per_worker
def _id_memory(path: str) -> tuple[UnitMemory, np.ndarray]:
    codec = load_codec(path)
    is_byte = np.zeros(len(codec.surface), bool)
    is_byte[codec.byte_ids] = True
    # Line breaks have no piece of their own; they are no sign of a strange script.
    is_byte[codec.byte_ids[10]] = False
    return UnitMemory(codec, lambda ids: np.array(ids, np.int32).tobytes()), is_byte


def fertility(ids: np.ndarray, n_chars: int, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and entropy of the tokens in bits."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    ordered = np.sort(ids)
    counts = np.diff(np.r_[np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]), len(ids)])
    entropy = math.log2(len(ids)) - float((counts * np.log2(counts)).sum()) / len(ids)
    return n_chars / len(ids), float(is_byte[ids].mean()), entropy


def length_class(n_tokens: int) -> int:
    """Class of a text's length; each class reaches to twice the tokens of the one before."""
    return min(int(n_tokens).bit_length(), MOST_BITS)


def measures(text: Column, model_path: str) -> Column:
    """Struct of all measures of a text; a null text is measured like an empty one.

    A text fails the base rules with under 10 words, or with over a fifth of its words in
    repeated runs of five.
    """

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
        "n_tokens long, length_class int, chars_per_token double, byte_share double, token_entropy double"
    )
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory, is_byte = _id_memory(model_path)
        (ids_of,) = memory.known
        for texts in batches:
            rows = []
            for block in in_blocks([t or "" for t in texts]):
                units = [memory.codec.units(t) for t in block]
                memory.learn(units)
                for own, text in zip(units, block):
                    ids = np.frombuffer(b"".join([ids_of[u] for u in own]), np.int32)
                    base = base_measures(text)
                    failed = base[0] < 10 or 100 * base[4] > 20 * base[0]
                    rows.append((*base, failed, len(ids), length_class(len(ids)), *fertility(ids, len(text), is_byte)))
            yield pd.DataFrame(rows, columns=range(11))

    return measure(text)


def measured(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with the measures of every ``text`` as ``_measures``, unless it has them already."""
    if "_measures" in docs.columns:
        return docs
    return docs.withColumn("_measures", measures(F.col("text"), model_path))


def accepted(bands: dict[str | None, Band] | None = None) -> Column:
    """Whether to keep a row of ``measured`` texts: it passes the base rules and its language's band.

    A null or unknown language gets the general band.
    """
    bands = bands or BANDS

    def limits(band: Band) -> Column:
        entropy = [F.lit(band.entropy_by_length.get(n, band.least_entropy)) for n in range(MOST_BITS + 1)]
        names = ("least_tokens", "least_chars", "most_chars", "most_bytes")
        return F.struct(*[F.lit(getattr(band, name)).alias(name) for name in names], F.array(*entropy).alias("least_entropy"))

    of_language = F.create_map(*[c for code, band in bands.items() if code for c in (F.lit(code), limits(band))])
    band, fit = F.coalesce(of_language[F.col("lang")], limits(bands[None])), F.col("_measures")
    return ~fit["base_failed"] & (
        (fit["n_tokens"] < band["least_tokens"])
        | fit["chars_per_token"].between(band["least_chars"], band["most_chars"])
        & (fit["byte_share"] <= band["most_bytes"])
        & (fit["token_entropy"] >= band["least_entropy"][fit["length_class"]])
    )


def judge_texts(docs: DataFrame, model_path: str, bands: dict[str | None, Band] | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``lang``): the measures and whether to keep it."""
    judged = measured(docs, model_path).select("doc_id", "_measures.*", accepted(bands).alias("kept"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *base, "kept", "chars_per_token", "byte_share", "token_entropy")


def learn_bands(docs: DataFrame, labels: DataFrame, model_path: str) -> dict[str | None, Band]:
    """Bands from all texts of ``docs`` that ``labels`` (``doc_id``, ``quality``) calls good, which is 1.

    The lower limits are quantiles of each language's texts; entropy grows with a text's length,
    so each length has its own limit. The upper limits stay wide: good text with a few characters
    of another script has byte tokens too. Languages with too few good texts keep their wide bands.
    """
    good = docs.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    texts = measured(good, model_path).select("lang", "_measures.*")
    # As a filter, this would move below the join and measure every text.
    counted = ~F.col("base_failed") & (F.col("n_tokens") >= Band.least_tokens)
    # Length class 0 stands for texts of any length.
    values = [("chars_per_token", F.lit(0)), ("token_entropy", F.lit(0)), ("token_entropy", F.col("length_class"))]
    each = [
        F.struct(F.lit(name).alias("measure"), length.alias("length"), F.round(name, LIMIT_DECIMALS).alias("value"))
        for name, length in values
    ]
    counts = texts.where("lang is not null").select("lang", F.inline(F.when(counted, F.array(*each)))).groupBy("lang", "measure", "length", "value").count()
    limits = counts.groupBy("lang", "measure", "length").agg(
        F.sum("count").alias("texts"), F.percentile("value", CUT_OFF, F.col("count")).alias("least")
    )
    # A few numbers for each language.
    found = {(r["lang"], r["measure"], r["length"]): (r["texts"], r["least"]) for r in limits.collect()}
    bands = dict(BANDS)
    for lang in {lang for lang, _, _ in found}:
        n_texts, least_chars = found[lang, "chars_per_token", 0]
        if n_texts < LEAST_OF_LANGUAGE:
            continue
        by_length = {n: found[lang, "token_entropy", n] for n in range(MOST_BITS + 1) if (lang, "token_entropy", n) in found}
        bands[lang] = replace(
            bands.get(lang, bands[None]),
            least_chars=least_chars,
            least_entropy=by_length.pop(0)[1],
            entropy_by_length={n: least for n, (own, least) in by_length.items() if own >= LEAST_OF_LENGTH},
        )
    return bands


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs, model_path = read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")
    docs = stored(measured(docs, model_path).select("doc_id", "lang", "_measures"), "measured")
    return judge_texts(docs, model_path, learn_bands(docs, read_table(spark, folder, "labels"), model_path))
