"""Structured Streaming jobs of the pipeline.

Each job is a thin ``writeStream`` around the batch functions of :mod:`tidemark.plans`:

* :func:`ingest_orders` appends the order stream to the keyless order table (file sink,
  exactly once through its commit log).
* :func:`count_words` keeps the running word count in streaming state and upserts the
  changed counts into the keyed count table at each commit; compaction is a separate job.
* :func:`load_shopper_snapshot` and :func:`sync_shopper_changes` keep the keyed shopper table
  equal to its source: snapshot rows first, then decoded change records per commit, with
  malformed records quarantined.
* :func:`lookup_orders_stream` joins each order to its shopper's row as of the order's time.
* :func:`follow_changelog` is a named reader: it folds the changelog into the report's view.

The per-country sales are a stream of their own, in :mod:`tidemark.streaming.country_sales`.

Every ``foreachBatch`` writes with :func:`tidemark.streaming.commits.write_commit` or as a numbered
commit of a :class:`~tidemark.streaming.shared_table.SharedTable`, so a batch replayed after a
failure replaces its own output, or finds it done, and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import FROM_START, epoch_micros
from tidemark.operators.changelog import last_row_per_key
from tidemark.plans.orders import ORDER_COLUMNS, asof_matches, points_for
from tidemark.plans.shoppers import COLUMNS, folded_history, lookup_changelog_from
from tidemark.sources.cdc import classify_records, decode_classified, snapshot_changes
from tidemark.sources.tables import ORDER_FEED
from tidemark.streaming.commits import COMMIT, CarriedState, read_commit, read_commits, write_commit
from tidemark.streaming.shared_table import SharedTable

EVERY_TEN_SECONDS = {"processingTime": "10 seconds"}
EVERY_TWO_SECONDS = {"processingTime": "2 seconds"}

# Rows of the keyed shopper table as the sync writes them: change rows with their record's
# position and arrival. Snapshot rows have no position or arrival, nor has what is folded.
SHOPPER_ROWS = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("row_kind", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

#: The sync's name as a writer of the shopper table.
CHANGES = "changes"

SHOPPER_CHANGELOG = T.StructType([f for name in ("batch_id", "row_kind", *COLUMNS) for f in SHOPPER_ROWS if f.name == name])

REJECTS = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Orders joined to their shopper's row, as of their time (and with the instant of the match
# when the lookup waits).
ASOF_MATCHED = T.StructType(
    [
        *ORDER_FEED.fields,
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
    ]
)
MATCHED = T.StructType([*ASOF_MATCHED.fields, T.StructField("matched_at", T.TimestampType())])

CHANGELOG = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_kind", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("orders_count", T.LongType()),
    ]
)


def start(writer, checkpoint: str, trigger: dict, name: str | None) -> StreamingQuery:
    """Start a stream with its checkpoint, trigger and name."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


# Orders.


def ingest_orders(
    orders: DataFrame, table_path: str, checkpoint: str, trigger: dict = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Append every order row, repeats and NULLs included, to the keyless order table."""
    writer = orders.select(*ORDER_COLUMNS).writeStream.format("parquet").option("path", table_path).outputMode("append")
    return start(writer, checkpoint, trigger, None)


# Word count.


def count_words(words: DataFrame, table_path: str, checkpoint: str, trigger: dict = EVERY_TEN_SECONDS) -> StreamingQuery:
    """Running count per word; each commit upserts the words whose count changed."""
    counts = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_commit(batch.select("word", "cnt"), table_path, batch_id)

    return start(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger, None)


WORD_UPSERTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])


def read_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current counts of the write-only count table: the latest upsert per word."""
    ups = read_commits(spark, table_path, WORD_UPSERTS)
    last = ups.groupBy("word").agg(F.max_by("cnt", F.col(COMMIT)).alias("cnt"))
    return last


# Shopper sync.


def shopper_table(spark: SparkSession, path: str) -> SharedTable:
    """The keyed shopper table at ``path``: written by the sync, folded by upkeep, read by lookups."""
    return SharedTable(spark, path, SHOPPER_ROWS)


def load_shopper_snapshot(snapshot: DataFrame, table: SharedTable) -> None:
    """First phase of the sync: the source table's rows as inserts, before any change. Loading
    them again, as after a restart, changes nothing."""
    rows = snapshot_changes(snapshot).withColumns(
        {"pos": F.lit(None).cast("bigint"), "arrived_at": F.lit(None).cast("timestamp")}
    )
    table.append(rows, "snapshot", 0)


class LookupChangelog:
    """What each 10-second commit changed in the shopper table, found by looking up the old rows.

    A micro-batch may end in the middle of such a commit, so the rows of the newest one are held
    back until a later one comes. Below ``path``, every micro-batch writes a folder of its own,
    which it replaces when it is repeated.
    """

    def __init__(self, table: SharedTable, path: str):
        self.table, self.path = table, path
        self.held = CarriedState(table.spark, f"{path}_held", SHOPPER_ROWS)
        self.progress = CarriedState(table.spark, f"{path}_progress", T.StructType([T.StructField("published_to", T.LongType())]))

    def publish_snapshot(self, snapshot: DataFrame) -> None:
        """The first changes: every row of the snapshot is new."""
        write_commit(snapshot_changes(snapshot).select(*SHOPPER_CHANGELOG.fieldNames()), self.path, -1)

    def publish(self, new: DataFrame, n: int, ended: bool = False) -> None:
        """Publish the commits that are complete with the ``new`` rows, which the table doesn't hold
        yet; with ``ended`` also the newest."""
        held = self.held.read(n - 1)
        done = (self.progress.read(n - 1).first() or (0,))[0]
        waiting = held.unionByName(new.select(*SHOPPER_ROWS.fieldNames())).persist()
        newest = waiting.agg(F.max("batch_id")).first()[0]
        through = done if newest is None else max(done, newest if ended else newest - 1)
        # Records that come after their commit was published count in the next one.
        waiting = waiting.withColumn("batch_id", F.greatest("batch_id", F.lit(done + 1)))
        due = waiting.where(F.col("batch_id") <= through)
        before = self.table.read().join(held.select("id", "seq"), ["id", "seq"], "left_anti").join(due.select("id"), "id", "left_semi")
        before = folded_history(before, F.lit(1 << 62)).withColumn("batch_id", F.lit(done).cast("bigint"))
        changes = lookup_changelog_from(before.unionByName(due)).where(F.col("batch_id") > done)
        write_commit(changes, self.path, n)
        self.held.write(waiting.where(F.col("batch_id") > through), n)
        self.progress.write(self.table.spark.createDataFrame([(through,)], "published_to long"), n)

    def publish_rest(self) -> None:
        """End of the input: publish the newest commit as well, until the stream goes on."""
        self.publish(self.table.spark.createDataFrame([], SHOPPER_ROWS), self.table.version().done.get(CHANGES, -1) + 1, ended=True)

    def read(self) -> DataFrame:
        return read_commits(self.table.spark, self.path, SHOPPER_CHANGELOG).drop(COMMIT)


def sync_shopper_changes(
    records: DataFrame,
    table: SharedTable,
    rejects_path: str,
    checkpoint: str,
    trigger: dict = EVERY_TEN_SECONDS,
    changelog: LookupChangelog | None = None,
) -> StreamingQuery:
    """Second phase of the sync: decode each commit's captured records into the keyed table,
    quarantine the malformed ones, and publish what changed in the table if a changelog is given."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist()
        write_commit(
            classified.where(F.col("reason").isNotNull()).select(*REJECTS.fieldNames()), rejects_path, batch_id
        )
        if changelog and table.version().done.get(CHANGES, -1) < batch_id:
            changelog.publish(decode_classified(classified), batch_id)
        table.append(decode_classified(classified), CHANGES, batch_id)
        classified.unpersist()

    return start(records.writeStream.foreachBatch(apply), checkpoint, trigger, None)


def fold_shopper_table(table: SharedTable, cut_micros: int | None) -> bool:
    """Fold the history up to an instant into one row per shopper. Lookups of orders processed
    since then find the same rows as before, also streams that run meanwhile."""
    return table.fold(lambda rows: folded_history(rows.dropDuplicates(["id", "seq"]), F.lit(cut_micros).cast("bigint")))


def read_shopper_rows(table: SharedTable) -> DataFrame:
    """The shopper table's change rows with ``at``, the instant each became visible.

    A record delivered in two commits is stored twice; its copies share ``(id, seq)`` and
    fold as one.
    """
    return table.read().withColumn("at", F.coalesce(epoch_micros("arrived_at"), F.lit(FROM_START).cast("bigint")))


def read_shopper_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return read_commits(spark, rejects_path, REJECTS).drop(COMMIT).dropDuplicates(["pos"])


def shopper_changelog(table: SharedTable) -> DataFrame:
    """The sync's input changelog: its change rows unreduced, copies of a record once."""
    rows = table.read().dropDuplicates(["id", "seq"])
    return rows.select("batch_id", "seq", "row_kind", *COLUMNS)


# Order lookup as a stream.


def lookup_orders_stream(
    orders: DataFrame, shopper_table: SharedTable, out_path: str, checkpoint: str, trigger: dict = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Join each streamed order to its shopper's row as visible at its processing time.

    Each commit reads the shopper table as it then is, and of it only what its orders need; with
    :func:`fold_shopper_table` a late commit reads no more than an early one. Emitted rows never
    change."""

    def step(batch: DataFrame, n: int) -> None:
        found = batch.select(*ORDER_COLUMNS).persist()
        points = points_for(found, shopper_table.read())
        write_commit(asof_matches(found, points), out_path, n)
        points.unpersist()
        found.unpersist()

    return start(orders.writeStream.foreachBatch(step), checkpoint, trigger, None)


# Named changelog reader.

VIEW = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("row_kind", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("orders_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def follow_changelog(
    changelog: DataFrame, view_path: str, checkpoint: str, trigger: dict = EVERY_TWO_SECONDS
) -> StreamingQuery:
    """A named reader of a changelog: folds each commit into the view of the last row per
    country (deleted countries kept as their ``-D`` row). ``checkpoint`` is the reader's own
    position, so a restarted reader resumes where it stopped, skipping and repeating no
    commit."""

    def fold(batch: DataFrame, n: int) -> None:
        spark = batch.sparkSession
        prev = read_commit(spark, view_path, VIEW, n - 1)
        both = prev.unionByName(batch.select(*VIEW.fieldNames()))
        with_batch = last_row_per_key(both, "country", ["total", "orders_count", "batch_id"])
        write_commit(with_batch.select(*VIEW.fieldNames()), view_path, n)

    return start(changelog.writeStream.foreachBatch(fold), checkpoint, trigger, None)


def read_view(spark: SparkSession, view_path: str) -> DataFrame:
    """The reader's view after its last commit."""
    views = read_commits(spark, view_path, VIEW)
    last = views.select(F.max(COMMIT)).scalar()
    return views.where(F.col(COMMIT) == last).drop(COMMIT)
