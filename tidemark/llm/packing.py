"""Packing tokenised documents into sequences of a fixed length.

Only documents longer than a sequence are cut. Every piece is then placed whole. How many
pieces there are of each length is all the plan needs: that histogram has at most as many
entries as a sequence has tokens, whatever the corpus size, so the plan is made once for the
whole corpus. First, sets that dominate every alternative are fixed for good (Martello and
Toth's reduction): a piece that nothing fits beside stays alone, and a piece goes with the
largest partner that fits when no other set of pieces could use the room better. The rest is
placed best fit, longest pieces first. Equal bins are handled as one group with a count, and
Spark places each piece by its number among the pieces of its length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import numbered, once_per_worker, read_table, stored, tokenizer_file
from tidemark.llm.piece_codec import in_blocks

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Chunks of text remembered per Python worker; the memory is emptied when it is full.
REMEMBERED_CHUNKS = 1_200_000
PIECES = "array<struct<piece int, start long, length int, ids_crc32 long>>"
#: A run of letters ends before these marks, so the text can be cut there.
BEFORE_MARK = re.compile(rb"(?<=[a-z])(?=[.,;:!?])")


class ChunkTokenizer:
    """Token ids of whole texts, from the ids of their distinct chunks between white space.

    For tokenizers that drop white space and lower-case: no token spans a space, and ASCII
    letters may be lowered beforehand. Texts that may hold special tokens go to the library whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        names = sorted(self.library.get_vocab().items(), key=lambda x: x[1])
        self.ends = np.array([name.endswith("</w>") for name, _ in names])
        self.known: dict[bytes, bytes] = {}
        if self.library.encode("a b", add_special_tokens=False).ids != [
            i for x in "AB" for i in self.library.encode(x, add_special_tokens=False).ids
        ]:
            raise ValueError("only tokenizers that lower-case and drop white space")

    def _learn(self, chunks: list[bytes]) -> None:
        texts = [c.decode() for c in chunks]
        words = [i for i, t in enumerate(texts) if t.isalpha()]
        blocks = [words[i : i + 500] for i in range(0, len(words), 500)]
        alone = [i for i, t in enumerate(texts) if not t.isalpha()]
        encode = self.library.encode_batch_fast
        joined = encode([" ".join([texts[i] for i in b]) for b in blocks], add_special_tokens=False)
        for block, encoded in zip(blocks, joined):
            ids = np.array(encoded.ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) != len(block):  # a letter that normalises to more than one word
                alone += block
                continue
            raw, at = ids.tobytes(), 0
            for i, end in zip(block, (4 * ends).tolist()):
                self.known[chunks[i]] = raw[at:end]
                at = end
        for i, encoded in zip(alone, encode([texts[i] for i in alone], add_special_tokens=False)):
            self.known[chunks[i]] = np.array(encoded.ids, "<u4").tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        whole = [any(s in t for s in self.specials) for t in texts]
        chunks = [
            [] if w else BEFORE_MARK.sub(b" ", t.encode().lower()).split() for w, t in zip(whole, texts)
        ]
        new = [c for c in set().union(*chunks) if c not in self.known]
        if len(self.known) + len(new) > REMEMBERED_CHUNKS:
            self.known.clear()
            new = list(set().union(*chunks))
        self._learn(new)
        known = self.known
        return [
            np.array(self.library.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
            if w
            else b"".join([known[c] for c in own])
            for w, t, own in zip(whole, texts, chunks)
        ]


@once_per_worker
def load_tokenizer(path: str) -> ChunkTokenizer:
    """The tokenizer at ``path``, once per Python worker."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return ChunkTokenizer(path)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document: ``piece``, ``start``, ``length`` and a checksum of its ids."""

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for texts in in_blocks([t or "" for t in batch]):
                for ids in tokenizer.encode_all(texts):
                    ids += end
                    rows.append([
                        {"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                        for i, part in enumerate(
                            ids[at : at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)
                        )
                    ])
            yield pd.Series(rows)

    return docs.select("doc_id", F.explode(pieces("text")).alias("_p")).select("doc_id", "_p.*")


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Bins for ``counts[length]`` pieces of each length, as groups of equal bins.

    Each group is how many bins it has, and the (length, repetitions) in each of them.
    """
    left = {s: n for s, n in counts.items() if n}
    sizes = sorted(left)
    groups: list[tuple[int, list[tuple[int, int]]]] = []

    def take(size: int, n: int) -> None:
        left[size] -= n
        if not left[size]:
            del left[size]
            sizes.pop(bisect_left(sizes, size))

    for size in sorted(left, reverse=True):  # the reduction
        while left.get(size):
            room = capacity - size
            take(size, 1)  # its partner is another piece
            at = bisect_left(sizes, room + 1)
            partner = sizes[at - 1] if at else None
            if size in left:
                left[size] += 1
            else:
                left[size] = 1
                insort(sizes, size)
            if partner is None:
                n = left[size] if size > room else 1
                groups.append((n, [(size, 1)]))
                take(size, n)
                continue
            smallest = sizes[0] * 2 if left[sizes[0]] > 1 else sizes[0] + (sizes[1] if len(sizes) > 1 else capacity)
            if partner < room and smallest <= room:
                break
            if partner == size:
                n = left[size] // 2
                groups.append((n, [(size, 2)]))
                take(size, 2 * n)
            else:
                n = min(left[size], left[partner])
                groups.append((n, [(size, 1), (partner, 1)]))
                take(size, n)
                take(partner, n)

    open_bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {capacity: []}
    rooms = [capacity]  # rooms of open bins, and always a fresh bin's
    for size in sorted(left, reverse=True):  # best fit, longest first
        n = left[size]
        while n:
            room = rooms[bisect_left(rooms, size)]
            bins, held = open_bins[room].pop() if room < capacity else (n, [])
            fit = room // size
            full = min(bins, n // fit)
            parts = [(full, fit)] if full else []
            n -= full * fit
            if full < bins and n < fit and n:
                parts.append((1, n))
                n = 0
            used = sum(b for b, _ in parts)
            if room < capacity:
                if used < bins:
                    open_bins[room].append((bins - used, held))
                if not open_bins[room]:
                    del open_bins[room]
                    rooms.pop(bisect_left(rooms, room))
            for some, fits in parts:
                after = room - fits * size
                if after not in open_bins:
                    open_bins[after] = []
                    insort(rooms, after)
                open_bins[after].append((some, [*held, (size, fits)]))
    return groups + [group for bins in open_bins.values() for group in bins]


def placements(groups: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first number, repetitions, first sequence, offset), sorted: where pieces go."""
    rows, base, given = [], 0, {}
    for bins, held in groups:
        offset = 0
        for size, fits in held:
            first = given.get(size, 0)
            rows.append((size, first, fits, base, offset))
            given[size] = first + bins * fits
            offset += size * fits
        base += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (``doc_id``, ``piece``, ``length``, ...)."""
    # At most ``capacity`` rows, one per length.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = placements(plan_bins(counts, capacity))
    starts = np.array([(s << 44) + first for s, first, *_ in table.tolist()], np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = table[np.searchsorted(starts, (length.to_numpy("int64") << 44) + number.to_numpy("int64"), "right") - 1]
        nth = number.to_numpy("int64") - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * row[:, 0]})

    order = F.struct("doc_id", "piece", "ids_crc32")
    ranked = numbered(pieces, "length", order, sum(counts.values()), "_number")
    return ranked.withColumn("_at", place("length", "_number")).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "_at.*"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), end each with id 1, and pack all pieces.

    A null text counts as empty and is its end id alone; repeated rows are packed each; an empty
    table gives no rows; other columns are ignored.
    """
    return pack(stored(cut_documents(docs, tokenizer_path, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
