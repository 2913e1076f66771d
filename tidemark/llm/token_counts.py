"""Token counts of whole documents, huge ones encoded in overlapping chunks.

A document longer than a chunk is encoded piece by piece. Neighbouring chunks overlap; both
encodings of the overlap are searched for a common token boundary that no merge can cross, and
the two token lists are spliced there. If the overlap holds no such boundary it is widened.
The boundary is proven by the vocabulary: when no token has a space mark after another
character, a token never reaches from one word into the next, so the tokens on each side of a
word start do not depend on the text beyond it. A model without that property is refused.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import once_per_worker, read_table, tokenizer_file

SPACE_MARK = "▁"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256


@once_per_worker
def load_model(path: str):
    """The sentencepiece model at ``path``, once per Python worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(model.get_piece_size()):
        if SPACE_MARK in model.id_to_piece(i).lstrip(SPACE_MARK):
            raise ValueError("the model has tokens that reach across word starts")
    return model


def _spans(model, text: str) -> list[tuple[int, int]]:
    return model.encode(text, return_type="offset_mapping")["offsets"]


def _splice(text: str, left: list, left_at: int, right: list, right_at: int) -> tuple[int, int] | None:
    """First word start that begins a token in both encodings: its token's index in each."""
    for j, (begin, _) in enumerate(right):
        at = begin + right_at
        if begin and text[at] in " ▁" and text[at - 1] not in " ▁":
            i = bisect_left(left, (at - left_at,))
            if i == len(left):
                return None
            if left[i][0] == at - left_at:
                return i, j
    return None


def count_long(model, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoded in overlapping chunks and spliced at common word starts."""
    total = start = skip = 0  # skip: tokens of this chunk that the previous one has counted
    end = min(len(text), chunk + overlap)
    left = _spans(model, text[:end])
    while end < len(text):
        after = max(end - overlap, start + 1)
        next_end = min(len(text), end + chunk)
        right = _spans(model, text[after:next_end])
        common = _splice(text, left, start, right, after)
        if common is None or common[0] < skip:
            overlap *= 2
            end = min(len(text), end + overlap)
            left = _spans(model, text[start:end])
            continue
        total += common[0] - skip
        start, end, left, skip = after, next_end, right, common[1]
    return total + len(left) - skip


def token_count(text: Column, model_path: str, chunk: int = CHUNK_CHARS) -> Column:
    """Number of tokens of each text (null counts as empty), without begin or end tokens."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_path)
        for texts in batches:
            counts = [0] * len(texts)
            short = []
            for i, text in enumerate(texts):
                if text and len(text) > chunk:
                    counts[i] = count_long(model, text, chunk)
                elif text:
                    short.append((i, text))
            for at in range(0, len(short), 256):
                part = short[at : at + 256]
                for (i, _), ids in zip(part, model.encode([t for _, t in part], num_threads=1)):
                    counts[i] = len(ids)
            yield pd.Series(counts, dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): size in bytes and tokens, and whether over ``limit``.

    A null text counts as empty; repeated rows stay repeated; other columns are ignored.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and which exceed a 4096-token context."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
