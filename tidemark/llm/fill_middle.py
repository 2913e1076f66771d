"""Fill-in-the-middle training texts: cut a text twice and move its middle to the end.

Texts are cut only between units, which are whole runs of the letters A to Z and single other
characters. Every character falls in a class: no such letter, first letter of a run, or further
letter. A wavelet matrix over the classes of a block of texts counts each class before any
place; the counts of the first two classes add up to the units begun there, and bisection on
them finds the place where a unit with a given number starts, for all texts of the block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table
from tidemark.llm.piece_codec import in_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"

#: Shares, in percent, of the texts that are rearranged, and of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

#: Classes of characters. A unit begins at the first two.
OTHER, FIRST_LETTER, FURTHER_LETTER = 0, 2, 3


class BitRanks:
    """Bits that answer how many ones come before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(packed) // 8 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers that answers how often each occurs before a place.

    One level per binary digit, highest first; below each level the numbers with a 0 there come
    before those with a 1, in their order.
    """

    def __init__(self, values: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            bits = (values >> digit) & 1 == 1
            self.levels.append((digit, BitRanks(bits), len(bits) - np.count_nonzero(bits)))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs in front of each place in ``at``."""
        start, end = np.zeros_like(at), at
        for digit, bits, zeros in self.levels:
            ones = bits.ones(start), bits.ones(end)
            if (value >> digit) & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return end - start


def letter_classes(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of each code point in joined texts that begin at ``starts``."""
    letter = (chars | 32) - np.uint32(ord("a")) < 26
    further = np.r_[False, letter[:-1]] & letter
    # A text that starts with a letter starts a run, whatever the text before it ends with.
    further[starts[starts < len(chars)]] = False
    return (letter.astype(np.uint8) << 1) | further


def cut_texts(texts: list[str], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the places (in characters) of its earlier and later cut.

    ``first`` and ``second`` are whole numbers that choose the cuts: modulo one more than the
    text's units, each is the number of units in front of its cut.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    classes = WaveletMatrix(letter_classes(chars, starts), 2)

    def begun(at: np.ndarray) -> np.ndarray:
        return classes.rank(OTHER, at) + classes.rank(FIRST_LETTER, at)

    earlier = begun(starts)
    units = begun(ends) - earlier
    places = []
    for choice in (first, second):
        # The cut is the last place with no more than the wanted units begun before it.
        wanted = earlier + choice % (units + 1)
        low, high = starts, ends
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = begun(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        places.append(low - starts)
    return units, np.minimum(*places), np.maximum(*places)


def cuts(text: Column, first: Column, second: Column) -> Column:
    """Struct of a text's units ``n`` and the places of its cuts ``a`` and ``b`` (null text: empty)."""

    @F.pandas_udf("n long, a long, b long")
    def of_batch(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, first, second in batches:
            done, parts = 0, [np.zeros((3, 0), np.int64)]
            for block in in_blocks([t or "" for t in text]):
                own = slice(done, done + len(block))
                parts.append(np.stack(cut_texts(block, first.to_numpy()[own], second.to_numpy()[own])))
                done += len(block)
            yield pd.DataFrame(np.concatenate(parts, axis=1).T, columns=["n", "a", "b"])

    return of_batch(text, first, second)


def chance(seed: int, doc_id: Column, part: int) -> Column:
    """One of eight 32-bit numbers that a seed and a document's id fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("long")


def restored(output: Column, form: Column) -> Column:
    """The exact text that was rearranged to ``output``."""
    parts = F.split(output, ANY_MARK)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle(
    docs: DataFrame, seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n`` units, ``form``, the lengths of prefix and
    middle in characters, and the ``output`` to train on.

    Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (unchanged, both
    lengths null). Empty texts and those that hold one of the marks stay plain. The seed and the
    id alone decide on form and cuts, so repeated rows give equal results. A null text counts as
    empty, a null id as one without digits. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    h = [chance(seed, F.col("doc_id"), part) for part in range(4)]
    plain = (F.col("text") == "") | F.col("text").rlike(ANY_MARK) | (h[2] % 100 >= rearranged)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    a, b = F.col("_c.a").cast("int"), F.col("_c.b").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), a))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", a + 1, b - a))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", b + 1, F.length("text")))
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return rows.withColumns({"_c": cuts(F.col("text"), h[0], h[1]), "form": form}).select(
        "doc_id",
        F.col("_c.n").alias("n"),
        "form",
        F.when(moved, F.col("_c.a")).alias("prefix_chars"),
        F.when(moved, F.col("_c.b") - F.col("_c.a")).alias("middle_chars"),
        output.alias("output"),
    )


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with digests of the training text and of the text rebuilt from it."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    return found.select(
        *[c for c in found.columns if c != "output"],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
