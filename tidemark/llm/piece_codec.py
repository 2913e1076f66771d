"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A batch of texts is cut into units that no merge can cross: a new unit starts at a space mark
after another character, and line breaks, which no piece holds, stand alone. The distinct units of the batch are laid out as one flat symbol array. Each round finds every
unit's best-ranked pair by a segmented minimum, merges its leftmost occurrence in all units at
once, and compacts the arrays, until no pair is left. Where a merge cannot make a better-ranked
pair than itself, all its occurrences in a unit are merged in the same round, which keeps long
units from needing one round per merge. The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import once_per_worker, read_table, tokenizer_file

SPACE_MARK = "▁"
#: Units remembered per Python worker; the memory is emptied when it is full.
REMEMBERED_UNITS = 250_000
NO_PAIR = np.int32(2**31 - 1)


class PieceCodec:
    """Vocabulary and merge table of a BPE model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, training = model.normalizer_spec, model.trainer_spec
        kinds = model.SentencePiece
        if (
            training.model_type != training.BPE
            or not training.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        ):
            raise ValueError("only BPE models with byte fallback and identity normalisation")
        normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in normal):
            raise ValueError("the model has pieces that reach across word starts")
        self.byte_ids = [0] * 256
        self.surface = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == kinds.NORMAL:
                self.surface[i] = p.piece.replace(SPACE_MARK, " ").encode()
        # Characters that occur in pieces without being one get symbols after the vocabulary.
        letters = sorted({c for p in normal for c in p})
        extra = {c: len(model.pieces) + i for i, c in enumerate(c for c in letters if c not in normal)}
        symbol = {p: i for p, (i, _) in normal.items()} | extra
        self.extra = {i: c for c, i in extra.items()}
        self.of_char = np.full(0x110000, -1, np.int64)
        for c in letters:
            self.of_char[ord(c)] = symbol[c]
        order = {s: r for r, s in enumerate(sorted({s for _, s in normal.values()}, reverse=True))}
        self.width = len(model.pieces) + len(extra)
        pairs = [
            (symbol[p[:k]] * self.width + symbol[p[k:]], order[score], i)
            for p, (i, score) in normal.items()
            for k in range(1, len(p))
            if p[:k] in symbol and p[k:] in symbol
        ]
        pairs.sort()
        self.pair, rank, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.rank = rank.astype(np.int32)
        # A merge is steady if no pair with its result ranks as well as the merge itself.
        best = np.full(self.width, NO_PAIR, np.int32)
        np.minimum.at(best, self.pair // self.width, self.rank)
        np.minimum.at(best, self.pair % self.width, self.rank)
        self.steady = best[self.merged] > self.rank
        if "\n" in letters:
            raise ValueError("the model has pieces that hold line breaks")
        # Marks that no piece holds right after a letter: a unit can end before them.
        inside = {b for p in normal for a, b in zip(p, p[1:]) if a.isalpha()}
        marks = "".join(c for c in ".,;:!?" if c not in inside)
        self.closing = re.compile(f"(?<=[^\\W\\d_])(?=[{marks}])") if marks else None

    def units(self, text: str) -> list[str]:
        """Cut ``text`` where no merge can cross; joined, the units are the marked text."""
        if not text:
            return []
        if text[0] == " " or "  " in text or SPACE_MARK in text:
            return re.findall("▁+[^▁]*", SPACE_MARK + text.replace(" ", SPACE_MARK))
        # No piece holds a line break next to another character, so it can stand alone.
        marked = SPACE_MARK + text.replace(" ", " ▁").replace("\n", " \n ")
        return [u for u in (self.closing.sub(" ", marked) if self.closing else marked).split(" ") if u]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of the merge table for each pair of symbols, and its rank (NO_PAIR if none)."""
        code = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair, code), len(self.pair) - 1)
        found = (self.pair[at] == code) & (left >= 0) & (right >= 0)
        return at, np.where(found, self.rank[at], NO_PAIR)

    def encode_units(self, units: list[str]) -> list[list[int]]:
        """Token ids of each unit."""
        if not units:
            return []
        chars = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(units)), [len(u) for u in units])
        symbol = self.of_char[chars]
        symbol = np.where(symbol < 0, -1 - chars, symbol)
        row = np.zeros(len(symbol), np.int64)
        rank = np.full(len(symbol), NO_PAIR, np.int32)
        fresh = np.flatnonzero(owner[:-1] == owner[1:])
        done_symbols, done_owners = [], []
        while len(symbol):
            row[fresh], rank[fresh] = self._pairs(symbol[fresh], symbol[fresh + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbol)])
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = least < NO_PAIR
            if not live.all():
                done_symbols.append(symbol[~live])
                done_owners.append(owner[~live])
                symbol, owner, row, rank, least = (x[live] for x in (symbol, owner, row, rank, least))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == least)
            first = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
            # Of pairs that overlap in a run, every second one from the run's start is merged.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1] | first, np.arange(len(at)), 0))
            steady = np.minimum.reduceat(self.steady[row[at]], np.flatnonzero(first))
            at = at[first | (np.repeat(steady, np.diff(np.r_[np.flatnonzero(first), len(at)])) & ((np.arange(len(at)) - run) % 2 == 0))]
            symbol[at] = self.merged[row[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            rank[at] = NO_PAIR
            touched = np.zeros(len(symbol), bool)
            touched[at] = True
            touched[np.maximum(at - 1, 0)] = True
            symbol, owner, row, rank, touched = (x[keep] for x in (symbol, owner, row, rank, touched))
            # The symbol before a merged one may itself have been merged away.
            merged_at = np.flatnonzero(touched)
            touched[np.maximum(merged_at - 1, 0)] = True
            fresh = np.flatnonzero(touched[:-1])
            fresh = fresh[owner[fresh] == owner[fresh + 1]]
        symbols, owners = np.concatenate(done_symbols), np.concatenate(done_owners)
        order = np.argsort(owners, kind="stable")
        flat = symbols[order].tolist()
        ends = np.cumsum(np.bincount(owners, minlength=len(units))).tolist()
        out = [flat[a:b] for a, b in zip([0, *ends], ends)]
        strange = np.unique(owners[(symbols < 0) | (symbols >= len(self.surface))]).tolist()
        for i in strange:
            out[i] = [t for s in out[i] for t in self._spelled(s)]
        return out

    def _spelled(self, symbol: int) -> list[int]:
        """Byte tokens of a character that is no piece."""
        if 0 <= symbol < len(self.surface):
            return [symbol]
        letter = self.extra[symbol] if symbol >= 0 else chr(-1 - symbol)
        return [self.byte_ids[b] for b in letter.encode()]

    def encode(self, text: str) -> list[int]:
        return [t for ids in self.encode_units(self.units(text)) for t in ids]

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.surface[i] for i in ids])


@once_per_worker
def load_codec(path: str) -> PieceCodec:
    """The codec of the model at ``path``, once per Python worker."""
    return PieceCodec(path)


class UnitMemory:
    """What each of ``describe`` makes of a unit's token ids, worked out once per distinct unit."""

    def __init__(self, codec: PieceCodec, *describe):
        self.codec, self.describe = codec, describe
        self.known = tuple({} for _ in describe)

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the units of ``texts`` that are not known yet."""
        new = [u for u in set().union(*texts) if u not in self.known[0]]
        if len(self.known[0]) + len(new) > REMEMBERED_UNITS:
            for known in self.known:
                known.clear()
            new = list(set().union(*texts))
        ids = self.codec.encode_units(new)
        for known, describe in zip(self.known, self.describe):
            known.update(zip(new, map(describe, ids)))


def in_blocks(texts: list[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts in blocks of about ``chars`` characters, to bound a step's memory."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


@once_per_worker
def _digest_memory(path: str) -> UnitMemory:
    codec = load_codec(path)
    names = [str(i) for i in range(len(codec.surface))]
    return UnitMemory(codec, lambda ids: ",".join([names[i] for i in ids]), codec.decode_bytes)


def codec_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``), decode the ids, and digest both.

    A null text counts as empty: no ids, and the digests of empty strings. Repeated rows stay
    repeated; other columns are ignored.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = _digest_memory(model_path)
        names, surfaces = memory.known
        for batch in batches:
            rows = []
            for texts in in_blocks([t or "" for t in batch]):
                units = [memory.codec.units(t) for t in texts]
                memory.learn(units)
                for own in units:
                    ids = ",".join([names[u] for u in own])
                    text = b"".join([surfaces[u] for u in own])
                    rows.append((
                        ids.count(",") + 1 if own else 0,
                        hashlib.sha256(ids.encode()).hexdigest(),
                        hashlib.sha256(text[text[:1] == b" " :]).hexdigest(),
                    ))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("_d")).select("doc_id", "_d.*")


def document_codec_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids and round trip of every document, as digests to compare between runs."""
    return codec_digests(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
