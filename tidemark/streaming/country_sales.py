"""The flagship: per-country sales kept current from an order stream and a shopper change stream.

Each micro-batch adds its shopper changes to the job's own shopper history and looks up its
orders there. An order whose shopper has not arrived waits, carried from commit to commit, until
it matches or its deadline passes. A matched order counts for the country of its shopper's row in
the 10-second commit of the instant at which it matched, so the table's rows depend on the data
alone, not on how the streams were cut into micro-batches or on restarts.

The shopper history and the sales table are :class:`~tidemark.streaming.shared_table.SharedTable`
tables. Upkeep folds their old rows while the stream runs, so a late commit reads no more than an
early one; other jobs, such as :func:`merge_countries`, commit to the sales table as well.

The changelog is published for every second 10-second commit once no later match can fall in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import MICROS_PER_SECOND, commit_of, epoch_micros
from tidemark.operators.changelog import changes_between_points, publication_point
from tidemark.operators.merge import merge_changes
from tidemark.operators.summing import summing_state
from tidemark.plans.orders import ORDER_COLUMNS, WAIT_SECONDS, points_for, retry_matches, split_lookup
from tidemark.plans.sales import sum_by_country
from tidemark.plans.sales_table import EVERY, MAX_KEEP, MIN_KEEP, TTL_SECONDS, zero_sales
from tidemark.plans.shoppers import folded_history
from tidemark.sources.cdc import classify_records, decode_classified
from tidemark.sources.tables import COUNTRY_SALES_LOG, ORDER_FEED
from tidemark.streaming.commits import COMMIT, CarriedState, make_folder, read_commit, read_commits, write_commit
from tidemark.streaming.live import CHANGELOG, CHANGES, EVERY_TEN_SECONDS, MATCHED, REJECTS, shopper_table, start
from tidemark.streaming.shared_table import SharedTable

COMMIT_SECONDS = 10
SALES = ["total", "orders_count"]

#: Names of the sales table's writers: the stream, the merge, and the replay of expired orders.
ORDERS, MERGE, REPLAY = "orders", "country merge", "replay"

#: A wait in seconds beyond any table's age.
WITHOUT_LIMIT = 10**9

#: Rows of one commit share a ``seq``; a job that numbers rows after them has this much room.
SEQ_STRIDE = 1 << 36

#: Latest order time, shopper arrival and publication so far: microseconds, and a commit.
PROGRESS = T.StructType([T.StructField(c, T.LongType()) for c in ("orders_to", "shoppers_to", "published_to")])
STATE = T.StructType([f for f in CHANGELOG.fields if f.name in ("country", *SALES)])
DELTAS = T.StructType([f for f in CHANGELOG.fields if f.name != "row_kind"])


class SalesTables:
    """What the flagship writes below ``root``. One object stands for one run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.shoppers = shopper_table(spark, f"{root}/shoppers")
        self.sales = SharedTable(spark, f"{root}/country_sales", COUNTRY_SALES_LOG)
        # Handed from each commit to the next.
        self.pending = CarriedState(spark, f"{root}/orders_pending", ORDER_FEED)
        self.progress = CarriedState(spark, f"{root}/progress", PROGRESS)
        self.published = CarriedState(spark, f"{root}/country_sales_published", STATE)
        self.unpublished = CarriedState(spark, f"{root}/country_sales_unpublished", DELTAS)
        # One folder per commit.
        self.shopper_rejects = f"{root}/shopper_rejects"
        self.rejects = f"{root}/country_sales_rejects"
        self.expired = f"{root}/orders_expired"
        self.changelog = f"{root}/country_sales_changelog"
        self.merges = f"{root}/country_merges"
        self.replayed = f"{root}/orders_replayed"

    @property
    def last_commit(self) -> int:
        """The stream's last finished commit (-1 before the first): its sales are written last."""
        return self.sales.version().done.get(ORDERS, -1)

    def at_end(self, path: str) -> str:
        """Where the end-of-input flush writes what the stream writes to ``path``."""
        return f"{path}_at_end_of_input"


def _latest(*micros: int | None) -> int | None:
    return max((m for m in micros if m is not None), default=None)


def _instant(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def run_country_sales(
    orders: DataFrame,
    records: DataFrame,
    out: SalesTables,
    checkpoint: str,
    trigger: dict = EVERY_TEN_SECONDS,
    wait_seconds: int = WAIT_SECONDS,
    every: int = EVERY,
    shopper_lateness_seconds: int = 0,
    order_lateness_seconds: int = 600,
    retain: bool = True,
    fold_every: int = 10,
) -> StreamingQuery:
    """Keep the sales table current from ``orders`` and the shopper change ``records``.

    Both are one query, so the history that orders meet is never behind the job's own progress,
    and a late shopper row triggers a commit even when no order arrives. The snapshot is loaded
    into ``out.shoppers`` before.

    The shopper watermark is the latest arrival seen, less ``shopper_lateness_seconds`` when
    change files may be delivered out of arrival order. An order is decided only when the history
    covers what the decision needs: a match when its processing time is at or before the
    watermark; expiry when its deadline is, and lies before the end of the input seen. Orders may
    come up to ``order_lateness_seconds`` out of order: shopper rows from before that are folded
    into one per shopper every ``fold_every`` commits.

    With ``retain``, sales commits older than 60 s are folded after every commit, but for the
    newest; at most five stay.
    """
    tagged = orders.select(*ORDER_COLUMNS, F.lit(True).alias("__order")).unionByName(
        records.select("pos", "arrived_at", "payload", F.lit(False).alias("__order")), allowMissingColumns=True
    )

    def step(batch: DataFrame, n: int) -> None:
        batch = batch.persist()
        classified = classify_records(batch.where(~F.col("__order")).select("pos", "arrived_at", "payload")).persist()
        out.shoppers.append(decode_classified(classified), CHANGES, n)
        write_commit(classified.where(F.col("reason").isNotNull()).select(*REJECTS.fieldNames()), out.shopper_rejects, n)
        before = out.progress.read(n - 1).first() or (None, None, None)
        seen = batch.agg(F.max(epoch_micros("proc_time")), F.max(epoch_micros("arrived_at"))).first()
        late = shopper_lateness_seconds * MICROS_PER_SECOND
        orders_to = _latest(before[0], seen[0])
        shoppers_to = _latest(before[1], None if seen[1] is None else seen[1] - late)
        end = _latest(orders_to, shoppers_to if shoppers_to is None else shoppers_to + late)
        new_orders = batch.where(F.col("__order")).select(*ORDER_COLUMNS)
        outcome = decide_orders(out, n, new_orders, end, shoppers_to, wait_seconds)
        write_commit(outcome.where("rejected").select(*MATCHED.fieldNames()), out.rejects, n)
        write_commit(outcome.where("expired").select(*ORDER_COLUMNS), out.expired, n)
        out.pending.write(outcome.where("waiting").select(*ORDER_COLUMNS), n)
        sales = sales_by_commit(outcome).persist()
        # Later matches fall at or after what both streams have reached.
        complete = None if orders_to is None or shoppers_to is None else min(orders_to, shoppers_to)
        through = None if complete is None else complete // (COMMIT_SECONDS * MICROS_PER_SECOND) - 1
        published_to = publish(out, sales, n, before[2], through, every, out.changelog)
        out.progress.write(out.spark.createDataFrame([(orders_to, shoppers_to, published_to)], PROGRESS), n)
        out.sales.append(table_rows(sales, n), ORDERS, n)
        if retain:
            out.sales.fold(retained)
        if (n + 1) % fold_every == 0 and orders_to is not None:
            oldest = out.pending.read(n).agg(F.min(epoch_micros("proc_time"))).first()[0]
            cut = min(m for m in (orders_to - order_lateness_seconds * MICROS_PER_SECOND, oldest) if m is not None)
            out.shoppers.fold(lambda rows: folded_history(rows, F.lit(cut)))
        for cached in (sales, outcome, classified, batch):
            cached.unpersist()

    return start(tagged.writeStream.foreachBatch(step), checkpoint, trigger, "country_sales")


def decide_orders(
    out: SalesTables, n: int, new_orders: DataFrame, end: int | None, watermark: int | None, wait_seconds: int, ended: bool = False
) -> DataFrame:
    """The orders of commit ``n`` and those waiting from before, each with its shopper's row and
    one true flag of ``counted``, ``rejected`` (matched a NULL country), ``expired`` and ``waiting``.

    With ``ended`` the input has ended, and every order is decided. The result is persisted.
    """
    candidates = new_orders.unionByName(out.pending.read(n - 1)).persist()
    points = points_for(candidates, out.shoppers.read())
    outcome = split_lookup(candidates, points, _instant(end), wait_seconds)
    matched, expired = F.col("matched"), F.col("expired")
    if not ended:
        # Before any shopper change nothing is known to be covered, so those orders wait.
        at, reached = epoch_micros("proc_time"), F.lit(watermark).cast("bigint")
        matched &= F.coalesce(at <= reached, F.lit(False))
        expired &= F.col("customer_id").isNull() | F.coalesce(at + wait_seconds * MICROS_PER_SECOND <= reached, F.lit(False))
    named = F.col("country").isNotNull()
    flags = {"counted": matched & named, "rejected": matched & ~named, "expired": expired, "waiting": ~matched & ~expired}
    outcome = outcome.withColumns(flags).persist()
    outcome.count()
    points.unpersist()
    candidates.unpersist()
    return outcome


def sales_by_commit(outcome: DataFrame) -> DataFrame:
    """Sales per 10-second commit of the match and country."""
    commit = commit_of("matched_at", COMMIT_SECONDS).alias("batch_id")
    return outcome.where("counted").groupBy(commit, "country").agg(
        F.sum("total").cast("bigint").alias("total"), F.count(F.lit(1)).alias("orders_count")
    )


def table_rows(sales: DataFrame, n: int) -> DataFrame:
    """Sales as rows of the summing table, added by the stream's commit ``n``."""
    return sales.select(
        F.lit((n + 1) * SEQ_STRIDE).alias("seq"),
        "batch_id",
        F.timestamp_seconds(F.col("batch_id") * COMMIT_SECONDS).alias("batch_ts"),
        F.lit("+I").alias("row_kind"),
        "country",
        *SALES,
    )


def publish(
    out: SalesTables, sales: DataFrame, n: int, published_to: int | None, through: int | None, every: int, changelog: str
) -> int | None:
    """Publish the changes up to the last publication point that is complete ``through`` its commits.

    Sales that come after their point was published count in the next one. Returns the last
    point published so far.
    """
    waiting = out.unpublished.read(n - 1).unionByName(sales.select(*DELTAS.fieldNames()))
    state = out.published.read(n - 1)
    before = -1 if published_to is None else published_to
    point = before if through is None else max(before, through - (through + 1) % every)
    due = F.col("batch_id") <= point
    at = F.greatest(publication_point(F.col("batch_id"), every), F.lit(before + every))
    moved = state.select(F.lit(before).cast("bigint").alias("batch_id"), "country", *SALES).unionByName(
        waiting.where(due).withColumn("batch_id", at)
    )
    moved = moved.groupBy("country", "batch_id").agg(*[F.sum(v).alias(v) for v in SALES])
    so_far = Window.partitionBy("country").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    states = moved.select("country", "batch_id", F.struct(*[F.sum(v).over(so_far).alias(v) for v in SALES]).alias("state"))
    changes = changes_between_points(states, ["country"], "batch_id", SALES).where(F.col("batch_id") > before)
    write_commit(changes.select(*CHANGELOG.fieldNames()), changelog, n)
    out.published.write(moved.groupBy("country").agg(*[F.sum(v).alias(v) for v in SALES]), n)
    out.unpublished.write(waiting.where(~due), n)
    return None if point < 0 else point


def retained(rows: DataFrame, ttl_seconds: int = TTL_SECONDS, min_keep: int = MIN_KEEP, max_keep: int = MAX_KEEP) -> DataFrame:
    """The sales table after retention: expired commits folded into one row per country at the
    last of them, later rows unchanged.

    A commit expires when ``max_keep`` are newer, or ``min_keep`` are and it is more than
    ``ttl_seconds`` older than the newest.
    """
    newest = rows.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(max_keep + 1)
    ids = [r["batch_id"] for r in newest.collect()]
    expired = [
        b
        for rank, b in enumerate(ids, start=1)
        if rank > max_keep or (rank > min_keep and (ids[0] - b) * COMMIT_SECONDS > ttl_seconds)
    ]
    if not expired:
        return rows
    base = summing_state(rows.where(F.col("batch_id") <= expired[0])).withColumn("batch_id", F.lit(expired[0]).cast("bigint"))
    return table_rows(base, -1).unionByName(rows.where(F.col("batch_id") > expired[0]))


def flush_country_sales(out: SalesTables, wait_seconds: int = WAIT_SECONDS, every: int = EVERY) -> None:
    """End of input for a bounded run: decide every order still waiting, and publish the rest.

    The outcome counts until the stream finishes another commit, which decides the waiting orders
    by the live rules again.
    """
    n = out.last_commit + 1
    if n == 0:
        return
    orders_to, shoppers_to, published_to = out.progress.read(n - 1).first()
    none = out.spark.createDataFrame([], ORDER_FEED)
    outcome = decide_orders(out, n, none, _latest(orders_to, shoppers_to), None, wait_seconds, ended=True)
    write_commit(outcome.where("rejected").select(*MATCHED.fieldNames()), out.at_end(out.rejects), n)
    write_commit(outcome.where("expired").select(*ORDER_COLUMNS), out.at_end(out.expired), n)
    write_commit(outcome.where("waiting").select(*ORDER_COLUMNS), out.at_end(out.pending.path), n)
    sales = sales_by_commit(outcome).persist()
    left = out.unpublished.read(n - 1).select("batch_id").union(sales.select("batch_id"))
    last = left.agg(publication_point(F.max("batch_id"), every)).first()[0]
    publish(out, sales, n, published_to, last, every, out.at_end(out.changelog))
    out.sales.append(table_rows(sales, n), ORDERS, n, provisional=True)
    sales.unpersist()
    outcome.unpersist()


def read_outcome(out: SalesTables, path: str, schema: T.StructType) -> DataFrame:
    """All rows of ``out.rejects`` or ``out.expired``: those of finished commits, and of the
    end-of-input flush if no commit followed it."""
    last = out.last_commit
    done = read_commits(out.spark, path, schema).where(F.col(COMMIT) <= last)
    flushed = read_commits(out.spark, out.at_end(path), schema).where(F.col(COMMIT) == last + 1)
    return done.unionByName(flushed).drop(COMMIT)


def read_waiting(out: SalesTables) -> DataFrame:
    """Orders that the end-of-input flush left undecided: their wait outlasts the input."""
    flushed = read_commits(out.spark, out.at_end(out.pending.path), ORDER_FEED)
    return flushed.where(F.col(COMMIT) == out.last_commit + 1).drop(COMMIT)


def sales_rows(rows: DataFrame) -> DataFrame:
    """The sales table's amounts per commit and country, however many commits added to them."""
    added = rows.where("row_kind = '+I'").groupBy("batch_id", "country")
    return added.agg(F.sum("total").alias("total"), F.sum("orders_count").alias("orders_count"))


def merge_countries(out: SalesTables, source: DataFrame, every: int = EVERY) -> int:
    """Align the sales table's countries with those of ``source``, while the stream may run.

    Countries that ``source`` lacks are deleted, and its others inserted with zeros, in a commit
    after the table's last. The changes are published too. Returns their number: a second merge
    finds nothing to change and writes nothing.
    """

    def changes(rows: DataFrame, number: int) -> DataFrame:
        last = rows.agg(F.coalesce(publication_point(F.max("batch_id"), every), F.lit(-1)), F.coalesce(F.max("seq"), F.lit(0))).first()
        found = merge_changes(summing_state(rows), source, ["country"], zero_sales())
        published = found.withColumn("batch_id", F.lit(last[0] + every).cast("bigint")).select(*CHANGELOG.fieldNames())
        # Written first, and replaced if the merge has to start again on a newer table.
        write_commit(published, out.merges, number)
        stored = read_commits(out.spark, out.merges, CHANGELOG).where(F.col(COMMIT) == number)
        return stored.select(
            F.lit(last[1] + 1).alias("seq"),
            F.lit(last[0] + 1).cast("bigint").alias("batch_id"),
            F.timestamp_seconds(F.lit((last[0] + 1) * COMMIT_SECONDS)).alias("batch_ts"),
            "row_kind",
            "country",
            *SALES,
        )

    return out.sales.append_from(changes, MERGE)


def replay_expired(out: SalesTables, points: DataFrame) -> int:
    """Add the expired orders whose shopper has appeared since, each in the commit in which it did.

    ``points`` is the shoppers' whole history (see :func:`tidemark.plans.orders.lookup_points`);
    the stream's own may be folded. Replayed orders are remembered, identical rows by their
    number, so a second replay adds only what expired or appeared meanwhile. Returns the number of
    rows added to the sales table.
    """

    def recovered(_: DataFrame, number: int) -> DataFrame:
        before = read_commits(out.spark, out.replayed, MATCHED).where(F.col(COMMIT) < number)
        left = read_outcome(out, out.expired, ORDER_FEED).exceptAll(before.select(*ORDER_COLUMNS))
        # Written first, and replaced if the replay has to start again.
        write_commit(retry_matches(left, points, WITHOUT_LIMIT).select(*MATCHED.fieldNames()), out.replayed, number)
        found = read_commit(out.spark, out.replayed, MATCHED, number).withColumn("counted", F.col("country").isNotNull())
        # Odd multiples of half a stride are never a stream's.
        return table_rows(sales_by_commit(found), number).withColumn("seq", F.col("seq") + SEQ_STRIDE // 2)

    return out.sales.append_from(recovered, REPLAY)


def replayed_sales(out: SalesTables) -> DataFrame:
    """What all replays have added, per country."""
    done = out.sales.version().done.get(REPLAY, -1)
    found = read_commits(out.spark, out.replayed, MATCHED).where(F.col(COMMIT) <= done)
    return sum_by_country(found)


def stream_changelog(out: SalesTables) -> DataFrame:
    """All that was published, as a stream: by the flagship, at the end of its input, and by merges."""
    schema = T.StructType([*CHANGELOG.fields, T.StructField(COMMIT, T.LongType())])
    paths = [out.changelog, out.at_end(out.changelog), out.merges]
    for path in paths:  # a file stream needs its folder to exist
        make_folder(out.spark, path)
    first, *rest = [out.spark.readStream.schema(schema).parquet(path) for path in paths]
    for other in rest:
        first = first.unionByName(other)
    return first
