"""How the tokens of two tokenizers cover each other, per document and over a whole corpus.

Tokenizer A is a byte-level BPE, B a SentencePiece model. Both cover the same bytes, so their
tokens are intervals on one axis. All are sorted by start, with the running maximum of their ends;
where a start reaches it, both tokenizers end a token and a new group begins. Inside a group every
distinct start opens one link: the overlap of the A token and the B token that cover it.

Neither tokenizer has tokens that reach over a space into the next word, so texts are cut there and
each distinct stretch is aligned once. The corpus-wide count of a linked pair of ids needs all
documents: pairs are counted per chunk of documents, added up, and handed back to the chunks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import once_per_worker, read_table, stored, tokenizer_file
from tidemark.llm.piece_codec import SPACE_MARK, in_blocks

#: A stretch starts at a single space between other characters.
STRETCH_START = re.compile(r"(?<=[^ ])(?= \S)")
ODD_SPACES = re.compile(r" (?:\s|$)")

#: Links of the documents that make up a chunk, at least; it ends with a block of texts.
CHUNK_LINKS = 1_000_000
BLOCK_CHARS = 1_000_000
#: Distinct stretches remembered per Python worker; the memory is emptied when it is full.
REMEMBERED_STRETCHES = 200_000

CHUNKED = """chunk long, doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
links binary, pairs array<struct<a: int, b: int, n: long>>"""


def byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary of a byte-level tokenizer."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Two tokenizers and the bytes that each of their tokens stands for."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        of_letter = byte_of_letter()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.bytes_a[i] = bytes(of_letter[c] for c in token)
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            if SPACE_MARK in piece.lstrip(SPACE_MARK):
                raise ValueError("the model has pieces that reach across word starts")
            self.bytes_b.append(bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode())
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (self.bytes_a, self.bytes_b)]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids by A and by B of texts that start with a space; B adds that space itself."""
        parts = (texts[at : at + 10_000] for at in range(0, len(texts), 10_000))
        ids_a = [e.ids for part in parts for e in self.a.encode_batch_fast(part, add_special_tokens=False)]
        return ids_a, self.b.encode([t[1:] for t in texts], num_threads=1)


@once_per_worker
def load_pair(path_a: str, path_b: str) -> TokenizerPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return TokenizerPair(path_a, path_b)


def stretches(text: str) -> list[str]:
    """Cut a text that starts with a space where neither tokenizer's tokens reach across."""
    if ODD_SPACES.search(text):
        return STRETCH_START.split(text)
    return [f" {word}" for word in text[1:].split(" ")]


def coalesce(ids: tuple[list[list[int]], list[list[int]]], sizes: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Align texts given as ids by both tokenizers, whose tokens cover equal bytes in each text.

    Returns per token, in order of group, tokenizer and start: its text, id, side (0 or 1) and
    whether it begins a group; and per link: its text and both ids.
    """
    flat = [np.fromiter((i for own in side for i in own), np.int64) for side in ids]
    owner = np.concatenate([np.repeat(np.arange(len(side)), [len(own) for own in side]) for side in ids])
    ends = [np.cumsum(size[own]) for size, own in zip(sizes, flat)]
    start = np.concatenate([end - size[own] for size, own, end in zip(sizes, flat, ends)])
    side = np.repeat([0, 1], [len(own) for own in flat])
    token, end = np.concatenate(flat), np.concatenate(ends)
    order = np.lexsort((side, start))
    owner, start, side, token, end = (x[order] for x in (owner, start, side, token, end))
    reached = np.maximum.accumulate(end)
    group = np.cumsum(np.r_[True, start[1:] >= reached[:-1]][: len(start)])
    # The tokens that cover a start are the last of each side to begin at or before it.
    place = np.arange(len(start))
    cover = [np.maximum.accumulate(np.where(side == s, place, 0)) for s in (0, 1)]
    last = np.flatnonzero(np.r_[start[1:] > start[:-1], True][: len(start)])
    links = owner[last], token[cover[0][last]], token[cover[1][last]]
    by_group = np.lexsort((start, side, group))
    first = np.r_[True, np.diff(group[by_group]) > 0][: len(place)]
    return owner[by_group], token[by_group], side[by_group], first, *links


class StretchMemory:
    """Alignment of each distinct stretch, worked out once.

    ``numbers`` maps a stretch to its row in ``counts`` (A tokens, B tokens, groups, links) and in
    ``groups`` (their text); its links are ``links[starts[row] :][: counts[row, 3]]``. The row of a
    stretch whose tokens do not give back its bytes is -1.
    """

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.names = [[f"{mark}{i}" for i in range(max(map(len, pair.sizes)))] for mark in ("", ",", "|", ";")]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts, self.starts = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)
        self.links = np.zeros(0, np.int64)

    def learn(self, wanted: set[str]) -> None:
        new = [s for s in wanted if s not in self.numbers]
        if len(self.numbers) + len(new) > REMEMBERED_STRETCHES:
            self.forget()
            new = list(wanted)
        if not new:
            return
        ids, pair = self.pair.encode(new), self.pair
        whole = [
            b"".join([pair.bytes_a[i] for i in a]) == b"".join([pair.bytes_b[i] for i in b]) == s.encode()
            for s, a, b in zip(new, *ids)
        ]
        self.numbers.update((s, -1) for s, fits in zip(new, whole) if not fits)
        known = [s for s, fits in zip(new, whole) if fits]
        owner, token, side, first, linked, a, b = coalesce(
            tuple([own for own, fits in zip(part, whole) if fits] for part in ids), pair.sizes
        )
        begins = np.r_[True, np.diff(owner) > 0][: len(owner)]
        mark = np.where(begins, 0, np.where(first, 3, np.where(np.r_[False, np.diff(side) != 0][: len(side)], 2, 1)))
        written = [self.names[m][i] for m, i in zip(mark.tolist(), token.tolist())]
        bounds = [*np.flatnonzero(begins).tolist(), len(written)]
        count = lambda of, **kind: np.bincount(of, minlength=len(known), **kind)
        counts = np.stack([count(owner, weights=x) for x in (side == 0, side == 1, first)] + [count(linked)], axis=1)
        self.numbers.update(zip(known, range(len(self.groups), len(self.groups) + len(known))))
        self.groups += ["".join(written[i:j]) for i, j in zip(bounds, bounds[1:])]
        self.starts = np.r_[self.starts, len(self.links) + np.searchsorted(linked, np.arange(len(known)))]
        self.counts = np.concatenate([self.counts, counts.astype(np.int64)])
        self.links = np.r_[self.links, a << 32 | b]


@once_per_worker
def _stretch_memory(path_a: str, path_b: str) -> StretchMemory:
    return StretchMemory(load_pair(path_a, path_b))


def align_block(memory: StretchMemory, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Counts of each text (A tokens, B tokens, groups, links), digest of its groups, and all links in order."""
    cut = [stretches(f" {t}") if t else [] for t in texts]
    memory.learn(set().union(*cut))
    rows = [[memory.numbers[s] for s in own] for own in cut]
    rows = [[] if -1 in own else own for own in rows]
    digests = [hashlib.sha256(";".join([memory.groups[r] for r in own]).encode()).hexdigest() if own else "" for own in rows]
    flat = np.fromiter((r for own in rows for r in own), np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(own) for own in rows])
    counts = np.stack([np.bincount(owner, memory.counts[flat, k], len(rows)) for k in range(4)], axis=1).astype(np.int64)
    sizes = memory.counts[flat, 3]
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return counts, digests, memory.links[np.repeat(memory.starts[flat], sizes) + inside]


def chunked_alignment(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align every text. Documents come in chunks; their ``links`` are numbers of the chunk's
    distinct ``pairs``, which stand in its first row."""

    def as_chunk(number: int, ids: list, parts: list) -> pd.DataFrame:
        counts, digests = np.concatenate([c for c, _, _ in parts]), [d for _, own, _ in parts for d in own]
        pairs, links, n = np.unique(np.concatenate([k for _, _, k in parts]), return_inverse=True, return_counts=True)
        links, ends = links.astype("<i4"), np.cumsum(counts[:, 3])
        rows = pd.DataFrame(counts, columns=["n_a", "n_b", "n_groups", "n_links"])
        rows.insert(0, "doc_id", ids)
        rows.insert(0, "chunk", (TaskContext.get().partitionId() << 32) + number)
        rows["groups_sha256"] = digests
        rows["links"] = [links[end - size : end].tobytes() for end, size in zip(ends, counts[:, 3])]
        rows["pairs"] = None
        first = [{"a": a, "b": b, "n": k} for a, b, k in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), n.tolist())]
        rows.at[0, "pairs"] = first
        return rows

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = _stretch_memory(path_a, path_b)
        number, ids, parts, held = 0, [], [], 0
        for batch in batches:
            own, done = batch["doc_id"].tolist(), 0
            for texts in in_blocks([t or "" for t in batch["text"]], BLOCK_CHARS):
                parts.append(align_block(memory, texts))
                ids += own[done : done + len(texts)]
                done, held = done + len(texts), held + len(parts[-1][2])
                if held >= CHUNK_LINKS:
                    yield as_chunk(number, ids, parts)
                    number, ids, parts, held = number + 1, [], [], 0
        if ids:
            yield as_chunk(number, ids, parts)

    # Ids travel as text: pandas would turn whole numbers next to a null into inexact ones.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(align, CHUNKED)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """Corpus-wide ``count`` of each pair of ids (``a``, ``b``), and whether it is the ``best`` of its B id."""
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # A B id meets at most every A id, so a window over it is bounded by A's vocabulary.
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent of its B id, ties included), ``count_sum`` (the
    pairs' corpus-wide counts, summed over the links) and ``groups_sha256``.

    Both tokenizers see the text after one space. Null and empty texts, and those that the tokens
    do not give back byte by byte, have no tokens: zeros and an empty digest. Repeated rows count
    each; other columns are ignored; an empty table gives no rows.
    """
    aligned = stored(chunked_alignment(docs, path_a, path_b), "aligned-tokens")
    exploded = aligned.where("pairs is not null").select(F.col("chunk").alias("of_chunk"), F.posexplode("pairs").alias("link", "_p"))
    pairs = exploded.select("of_chunk", "link", "_p.*")
    totals = pairs.drop("n").join(pair_counts(pairs.select("a", "b", "n")), ["a", "b"]).select("of_chunk", "link", "count", "best")

    def add_up(texts: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(totals), np.int64), np.zeros(len(totals), np.int64)
        count[totals["link"]], best[totals["link"]] = totals["count"], totals["best"]
        links = [np.frombuffer(own, "<i4") for own in texts["links"]]
        texts["n_best"], texts["count_sum"] = [int(best[own].sum()) for own in links], [int(count[own].sum()) for own in links]
        return texts.drop(columns=["chunk", "links"])

    columns = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    texts = aligned.drop("pairs").groupBy("chunk")
    found = texts.cogroup(totals.groupBy("of_chunk")).applyInPandas(add_up, columns)
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cover each document."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokens(read_table(spark, folder, "documents"), *paths)
