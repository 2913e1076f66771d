"""Removing passages that already occur earlier in the corpus, byte by byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a text of
a smaller document id, or earlier in the same text. Copies of a whole text are settled by the
text's hash. In the other texts, every window of ``LENGTH`` bytes is named by the ``SEED``-byte
string in it with the least hash, so equal windows have equal names, and neighbouring windows
that share a name form one stretch. Only stretches whose name occurs twice are compared:

* Equal stretches are settled by their text, first inside a task and then between tasks.
* Different stretches of one name are narrowed to groups that agree on more and more bytes.
  What still differs is joined to one text, and its suffix array puts equal windows next to
  each other; all but the earliest are repeats.
* Where a passage is so common that one task can't hold the stretches at its edges, their
  windows are dealt out by their own hash instead, and compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import free_worker, read_table, stored
from tidemark.llm.suffix_order import suffix_array

LENGTH = 100
SEED = 32
#: Names, and bytes of stretches, that one task compares.
BUCKET_NAMES = 4_000_000
BUCKET_BYTES = 24_000_000
#: Stretches that one task compares at most; fuller buckets are compared window by window. A
#: bucket without a common name has under 700,000, as stretches begin some 35 bytes apart.
BUCKET_ROWS = 1_000_000
#: Bytes hashed at a time.
BLOCK = 1 << 20
#: A longer joined text is compared window by window instead of by suffixes.
LONGEST_JOINED = 16_384
#: Stretches are narrowed until windows have at most so many bytes outside what all share.
LEAST_FREE = 12
#: Bytes that UTF-8 never uses stand for what all stretches share, and for a stretch's end.
CORE_MARK, END_MARK = b"\xff", b"\xfe"
LAST_ID = (1 << 63) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x5851F42D4C957F2D
POWERS = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK, BASE, np.uint64)])
INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK, pow(BASE, -1, 1 << 64), np.uint64)])


def _least_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    rows = np.pad(x, (0, -len(x) % width), constant_values=np.iinfo(x.dtype).max).reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def stretches(text: bytes, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same name: name, its place, and the first and last window start."""
    parts = [[np.zeros(0, np.uint64)] + [np.zeros(0, np.int64)] * 3]
    for base in range(0, max(0, len(text) - length + 1), BLOCK - length + 1):
        data = np.frombuffer(text, np.uint8, min(BLOCK, len(text) - base), base)
        sums = np.r_[np.uint64(0), np.cumsum(LETTERS[data] * POWERS[: len(data)])]
        names = _mixed((sums[seed:] - sums[:-seed]) * INVERSES[: len(data) - seed + 1])
        # The place in the low bits makes the leftmost of equal names the least.
        ranked = (names & ~np.uint64(BLOCK - 1)) | np.arange(len(names), dtype=np.uint64)
        place = (_least_in_windows(ranked, length - seed + 1) & np.uint64(BLOCK - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:] - 1, len(place) - 1]
        parts.append([names[place[first]], place[first] + base, first + base, last + base])
    return tuple(np.concatenate(x) for x in zip(*parts))


def _repeated_names(docs: DataFrame, total: int) -> DataFrame:
    """Per text (``_node``), the names of its stretches that other texts have too."""
    buckets = max(1, -(-total // (SEED * BUCKET_NAMES)))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        seen = set()
        for batch in batches:
            found = [np.zeros((0, 2), np.uint64)]
            for node, text in zip(batch["_node"].to_pylist(), batch["_text"]):
                if node not in seen:
                    seen.add(node)
                    names = np.unique(stretches(text.as_py())[0])
                    found.append(np.c_[names, np.full(len(names), node, np.int64).view(np.uint64)])
            pairs = np.concatenate(found)
            bucket = (pairs[:, 0] % np.uint64(buckets)).astype(np.int64)
            ends = np.cumsum(np.bincount(bucket, minlength=buckets))
            parts = np.split(pairs[np.argsort(bucket, kind="stable")], ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["bucket", "pairs"],
            )

    def several(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = np.concatenate([np.frombuffer(p, np.uint64).reshape(-1, 2) for p in rows["pairs"]])
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        pairs = pairs[np.r_[True, (pairs[1:] != pairs[:-1]).any(axis=1)][: len(pairs)]]
        same = pairs[1:, 0] == pairs[:-1, 0]
        pairs = pairs[(np.r_[False, same] | np.r_[same, False])[: len(pairs)]]
        pairs = pairs[np.argsort(pairs[:, 1], kind="stable")]
        starts = np.flatnonzero(np.r_[True, pairs[1:, 1] != pairs[:-1, 1]][: len(pairs)])
        lists = [p.tobytes() for p in np.split(pairs[:, 0], starts[1:])] if len(pairs) else []
        return pd.DataFrame({"_node": pairs[starts, 1].view(np.int64), "names": lists})

    packed = docs.select("_node", "_text").mapInArrow(named, "bucket int, pairs binary")
    found = packed.groupBy("bucket").applyInPandas(several, "_node long, names binary")
    return found.groupBy("_node").agg(F.collect_list("names").alias("names"))


def _narrowed(parts: dict, core: int, length: int) -> Iterator[tuple[int, list]]:
    """Groups of stretches that agree on more than the ``core`` bytes they all share.

    A window holds the core and ``free`` other bytes, and at least half of these on one side. So
    stretches can only share a window with those that agree that far on the left or on the right.
    Each group's stretches are trimmed to the windows that reach as far, and share a longer core.
    """
    free = length - core
    left_half = free // 2
    right_half = free - left_half
    groups: dict[tuple[bool, bytes], list] = {}
    for text, (node, start, at) in parts.items():
        end = at + core
        a, b = max(0, at - free), end + right_half
        if at >= left_half and min(b, len(text)) - a >= length:
            group = groups.setdefault((True, text[at - left_half : at]), [])
            group.append((text[a:b], node, start + a, at - left_half - a))
        a = max(0, at - left_half)
        if len(text) >= end + right_half and len(text) - a >= length:
            group = groups.setdefault((False, text[end : end + right_half]), [])
            group.append((text[a:], node, start + a, at - a))
    for (left, _), group in groups.items():
        if len(group) > 1:
            yield core + (left_half if left else right_half), group


def repeats_under_name(rows: list[tuple[int, int, int, int, bytes]], length: int = LENGTH, seed: int = SEED):
    """Repeated byte ranges among stretches of one name, given in corpus order.

    A stretch is its text's order and node, its start, the name's place in it, and its bytes.
    Yields (node, start, end).
    """
    waiting = [(seed, [(text, node, start, place) for _, node, start, place, text in rows])]
    while waiting:
        core, group = waiting.pop()
        parts: dict[bytes, tuple[int, int, int]] = {}
        for text, node, start, at in group:
            if text in parts:
                yield node, start, start + len(text)
            else:
                parts[text] = node, start, at
        if len(parts) > 1 and length - core > LEAST_FREE:
            waiting += _narrowed(parts, core, length)
        elif len(parts) > 1:
            yield from _repeated_windows(parts, core, length)


def _repeated_windows(parts: dict, core: int, length: int) -> Iterator[tuple[int, int, int]]:
    """All but the earliest of equal windows, found next to each other in suffix order."""
    if sum(map(len, parts)) > LONGEST_JOINED:
        seen = set()
        for text, (node, start, _) in parts.items():
            for i in range(len(text) - length + 1):
                if (window := text[i : i + length]) in seen:
                    yield node, start + i, start + i + length
                seen.add(window)
        return
    joined, owner = bytearray(), []
    for text, (node, start, at) in parts.items():
        short = text[:at] + CORE_MARK + text[at + core :] + END_MARK
        owner += [(node, start + i) if i <= len(text) - length else None for i in range(len(short))]
        joined += short
    joined, width = bytes(joined), length - core + 1
    best = window = None  # the earliest start of the current window
    for i in suffix_array(joined):
        if owner[i] is None:
            continue
        if joined[i : i + width] != window:
            best, window = i, joined[i : i + width]
            continue
        later, best = max(i, best), min(i, best)
        node, start = owner[later]
        yield node, start, start + length


def _covered(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of byte ranges; ranges that touch become one."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _joined(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Union of (node, start, end) ranges within each node."""
    by_node: dict[int, list[tuple[int, int]]] = {}
    for node, start, end in found:
        by_node.setdefault(node, []).append((start, end))
    return [(node, a, b) for node, ranges in by_node.items() for a, b in _covered(ranges)]


def _repeats_by_window(rows: DataFrame) -> DataFrame:
    """Repeated byte ranges among stretches, however many share a name.

    Each batch keeps only the earliest of its equal windows, so few rows per window are left to
    compare between tasks.
    """

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[bytes, tuple[int, int, int]] = {}
            later = []
            for first, node, start, text in zip(*(batch[c].to_pylist() for c in ("first", "_node", "start", "text"))):
                for i in range(len(text) - LENGTH + 1):
                    own = first, node, start + i
                    window = xxhash.xxh3_128_digest(text[i : i + LENGTH])
                    other = best.setdefault(window, own)
                    if other is not own:
                        best[window] = min(own, other)
                        later.append((node, start + i, start + i + LENGTH) if other < own else (*other[1:], other[2] + LENGTH))
            rows = [(None, None, *r) for r in _joined(later)]
            rows += [(window, first, node, at, at + LENGTH) for window, (first, node, at) in best.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)

    kinds = pa.schema([("window", pa.binary()), *((c, pa.int64()) for c in ("first", "_node", "start", "end"))])
    windows = stored(rows.mapInArrow(earliest, "window binary, first long, _node long, start long, end long"), "windows")
    order = Window.partitionBy("window").orderBy("first", "_node", "start")
    between = windows.where("window is not null").withColumn("_n", F.row_number().over(order)).where("_n > 1")
    return windows.where("window is null").select("_node", "start", "end").union(between.select("_node", "start", "end"))


def _ranges(docs: DataFrame, total: int) -> DataFrame:
    """Repeated byte ranges of each distinct text, as (``_node``, ``ranges``)."""
    names = stored(_repeated_names(docs, total), "repeated-names")
    buckets = max(1, -(-total // BUCKET_BYTES))
    layout = "bucket int, name long, first long, _node long, start int, place int, text binary"

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, seen = set(), set()
        for batch in batches:
            rows = []
            for first, node, text, own in zip(*(batch[c] for c in ("first", "_node", "_text", "names"))):
                first, node = first.as_py(), node.as_py()
                if node in done:
                    continue
                done.add(node)
                text = text.as_py()
                name, place, low, high = stretches(text)
                _, at, times = np.unique(name, return_inverse=True, return_counts=True)
                own = np.frombuffer(b"".join(own.as_py() or []), np.uint64)
                keep = np.flatnonzero((times[at] > 1) | np.isin(name, own))
                for n, p, a, b in zip(*(x[keep].tolist() for x in (name.view(np.int64), place, low, high))):
                    part = text[a : b + LENGTH]
                    digest = xxhash.xxh3_128_digest(part)
                    if digest in seen:  # texts come in corpus order, so this one is later
                        rows.append((-1, n, first, node, a, b + LENGTH, None))
                    else:
                        seen.add(digest)
                        rows.append((n % buckets, n, first, node, a, p - a, part))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(kinds.names, r)) for r in rows], schema=kinds
            )

    kinds = pa.schema(
        [("bucket", pa.int32()), ("name", pa.int64()), ("first", pa.int64()), ("_node", pa.int64())]
        + [("start", pa.int32()), ("place", pa.int32()), ("text", pa.binary())]
    )

    def between(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["name", "first", "_node", "start"])
        found, own, last = [], [], None
        for name, *row in zip(*(rows[c] for c in ("name", "first", "_node", "start", "place", "text"))):
            if name != last:
                found += repeats_under_name(own)
                own, last = [], name
            own.append(row)
        found += repeats_under_name(own)
        return pd.DataFrame(_joined(found), columns=["_node", "start", "end"]).astype("int64")

    ordered = docs.join(names, "_node", "left").select("first", "_node", "_text", "names")
    found = stored(ordered.sortWithinPartitions("first", "_node").mapInArrow(compared, layout), "stretches")
    near = found.where("bucket = -1").select("_node", F.col("start").cast("long"), F.col("place").cast("long").alias("end"))
    open_ = found.where("bucket >= 0")
    full = [r["bucket"] for r in open_.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS).collect()]
    is_full = F.col("bucket").isin(full)
    far = open_.where(~is_full).groupBy("bucket").applyInPandas(between, "_node long, start long, end long")
    every = near.union(far)
    if full:
        every = every.union(_repeats_by_window(open_.where(is_full)))
    return stored(every.groupBy("_node").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "ranges")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` (``doc_id``, ``text``) the struct ``_kept`` of what remains of each text.

    Its fields: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``
    and ``text``, the remaining bytes as text without characters that were cut in two. A null
    text counts as empty. Rows that are equal in id and text are no repeats of each other; a null
    id comes last. Other columns are kept, but for names that begin with an underscore.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("_node", F.xxhash64(text, F.octet_length(text)))
    order = F.coalesce("doc_id", F.lit(LAST_ID))
    long_ = F.octet_length(text) >= LENGTH
    firsts = stored(
        rows.where(long_).groupBy("_node").agg(F.min(order).alias("first"), F.max(F.octet_length(text)).alias("n")), "firsts"
    )
    total = firsts.agg(F.sum("n")).first()[0] or 0
    first = firsts.select("_node", "first")
    distinct = rows.where(long_).select("_node", order.alias("first"), text.cast("binary").alias("_text"))
    ranges = _ranges(distinct.join(first, ["_node", "first"], "left_semi"), total)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    def cut(texts: pd.Series, copies: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, copy, own in zip(texts, copies, ranges):
            text = (text or "").encode()
            spans = [(0, len(text))] if copy else _covered([(r["start"], r["end"]) for r in own]) if own is not None else []
            kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)]))
            out.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    known = stored(first.join(ranges, "_node", "left").withColumnsRenamed({"first": "_first", "ranges": "_ranges"}), "known")
    copy = F.coalesce(order > F.col("_first"), F.lit(False))
    return rows.join(known, "_node", "left").withColumn("_kept", cut("text", copy, "_ranges")).select(*docs.columns, "_kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", *[f"_kept.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])
