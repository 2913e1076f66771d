"""Jobs over the stored per-country sales table (``country_sales_log``).

The table is keyed by country and sums ``total`` and ``orders_count``. Its stored rows are
deltas: ``+I`` adds, ``-D`` resets the country. Each row belongs to a commit (``batch_id``,
every 10 s) and has a write order ``seq``; a replayed commit may store a row twice with the
same ``seq``. Version ``n`` of the table is its rows with ``batch_id <= n``.

These jobs fold the deltas to states, publish the periodic changelog the live report reads,
reconcile the table's countries with the current shoppers', serve named readers from their
saved positions and expire old history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import fixed_cell
from tidemark.functions.time import floor_div
from tidemark.operators.changelog import changes_between_points, last_row_per_key, publication_point
from tidemark.operators.merge import merge_changes as merge_change_rows
from tidemark.operators.merge import merge_delete_stale, merge_insert_missing
from tidemark.operators.retention import eligible_commits, expire_run
from tidemark.operators.summing import commit_deltas, fold_commits, summing_state
from tidemark.plans import shoppers
from tidemark.plans.shoppers import current_countries
from tidemark.session import new_work_dir, table_path
from tidemark.sources.tables import CONSUMER_POSITIONS, COUNTRY_SALES_LOG, read_table
from tidemark.streaming.shared_table import SharedTable

KEY = "country"
VALUES = ["total", "orders_count"]
LOG_COLUMNS = ["seq", "batch_id", "batch_ts", "row_kind", KEY, *VALUES]
TABLE = "country_sales_log"

# Changelog publication period in commits, and report cell width in code points.
EVERY = 2
CELL_WIDTH = 25

# Retention of the live table (60 s, 1 to 5 versions) and of the batch compaction (10 min,
# at most 100 commits per run).
TTL_SECONDS, MIN_KEEP, MAX_KEEP = 60, 1, 5
COMPACT_TTL_SECONDS, EXPIRE_LIMIT = 600, 100

# Commits per bucket when readers' positions are matched to the commits after them.
POSITION_BUCKET = 1000


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TABLE)


def unique_rows(log: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed copies removed."""
    return log.dropDuplicates(["seq"])


def country_sales_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current per-country totals folded from the stored delta rows."""
    return summing_state(_log(spark, source_dir))


def country_sales_as_of(spark: SparkSession, source_dir: str, n: int = 30239) -> DataFrame:
    """Time travel: per-country totals as of commit ``n``."""
    return summing_state(_log(spark, source_dir), n)


def periodic_changelog(log: DataFrame, every: int = EVERY) -> DataFrame:
    """Net change of per-country totals at every ``every``-th commit up to the last commit."""
    states = fold_commits(commit_deltas(log, KEY, VALUES), KEY, VALUES)
    last_commit = log.select(F.max("batch_id")).scalar()
    at_point = (
        states.withColumn("__p", publication_point(F.col("batch_id"), every))
        .where(F.col("__p") <= last_commit)
        .groupBy(KEY, "__p")
        .agg(F.max(F.struct("batch_id", "present", *VALUES)).alias("__s"))
        .select(
            KEY,
            F.col("__p").alias("batch_id"),
            F.when(F.col("__s.present"), F.struct(*[F.col(f"__s.{v}").alias(v) for v in VALUES])).alias("state"),
        )
    )
    return changes_between_points(at_point, [KEY], "batch_id", VALUES).select("batch_id", "row_kind", KEY, *VALUES)


def country_sales_changelog_periodic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changelog of the sales table published every second commit."""
    return periodic_changelog(_log(spark, source_dir))


def country_sales_live_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report's view: the last changelog row per country, deleted countries kept."""
    return last_row_per_key(periodic_changelog(_log(spark, source_dir)), KEY, VALUES, keep_deleted=True)


def changelog_stats(log: DataFrame, changelog: DataFrame, every: int = EVERY) -> DataFrame:
    """Rows per changelog publication and the latest commit time among its two commits."""
    rows = changelog.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    ts = (
        log.groupBy("batch_id")
        .agg(F.max("batch_ts").alias("ts"))
        .withColumn("__p", publication_point(F.col("batch_id"), every))
        .groupBy("__p")
        .agg(F.max("ts").alias("last_update"))
    )
    return rows.join(ts, rows["batch_id"] == ts["__p"], "left").select("batch_id", "rows", "last_update")


def changelog_batch_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows published and update time per changelog publication of the sales table."""
    log = _log(spark, source_dir)
    return changelog_stats(log, periodic_changelog(log))


def sorted_report(view: DataFrame, width: int = CELL_WIDTH) -> DataFrame:
    """The report: one line per country in code-point order, four fixed-width cells.

    The view holds one row per key, so the global ordering runs over the key count only.
    """
    line = F.concat(*[fixed_cell(c, width) for c in ["row_kind", KEY, *VALUES]])
    position = F.row_number().over(Window.orderBy(F.col(KEY).asc()))
    return view.select(position.cast("int").alias("position"), KEY, line.alias("line"))


def country_report_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live report over the sales changelog: latest row per country, sorted, fixed width."""
    return sorted_report(country_sales_live_view(spark, source_dir))


# Key reconciliation with the current shoppers' countries.


def zero_sales() -> dict[str, Column]:
    """Values of a country the merge inserts: zero sales."""
    return {v: F.lit(0).cast("bigint") for v in VALUES}


def _merge_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return country_sales_state(spark, source_dir), current_countries(spark, source_dir)


def merge_insert_missing_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales table plus zero rows for current shoppers' countries it lacks."""
    target, source = _merge_inputs(spark, source_dir)
    return merge_insert_missing(target, source, [KEY], zero_sales())


def merge_delete_stale_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales table without countries that no current shopper has."""
    target, source = _merge_inputs(spark, source_dir)
    return merge_delete_stale(target, source, [KEY])


def merge_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``-D`` and ``+I`` rows the reconcile merge writes to the sales table."""
    target, source = _merge_inputs(spark, source_dir)
    return merge_change_rows(target, source, [KEY], zero_sales()).select("row_kind", KEY, *VALUES)


def as_new_commit(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows stored as one new commit after the log's last, with fresh ``seq`` values.

    The rows are one per key, so numbering them in one ordered pass is bounded by the key
    count.
    """
    last_batch = log.select(F.max("batch_id")).scalar()
    last_seq = log.select(F.max("seq")).scalar()
    n = F.row_number().over(Window.orderBy(F.col(KEY)))
    return changes.select(
        (F.coalesce(last_seq, F.lit(0)) + n).cast("bigint").alias("seq"),
        (F.coalesce(last_batch, F.lit(-1)) + 1).cast("bigint").alias("batch_id"),
        F.current_timestamp().alias("batch_ts"),
        "row_kind",
        KEY,
        *VALUES,
    )


def reconcile(log: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the merge writes as a new commit, the table's state after them)."""
    target = summing_state(log)
    written = as_new_commit(log, merge_change_rows(target, source, [KEY], zero_sales()))
    return written, summing_state(log.select(*LOG_COLUMNS).unionByName(written))


def stored_sales_table(spark: SparkSession, source_dir: str, work: str) -> SharedTable:
    """The sales table as one that jobs may commit to: its rows stay where they are, and what is
    added lies below ``work``."""
    table = SharedTable(spark, work, COUNTRY_SALES_LOG)
    table.adopt(table_path(source_dir, TABLE))
    return table


def merge_into_sales_table(table: SharedTable, source: DataFrame) -> int:
    """Write the rows that align the table's countries with those of ``source``, as one commit.

    Returns their number; a second merge finds nothing to write.
    """
    return table.append_from(lambda log, _: reconcile(log, source)[0], "country merge")


def country_sales_reconcile_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align the sales table's countries with current shoppers' countries; the merge's rows
    are written to the table as a new commit, and its new state is read back."""
    table = stored_sales_table(spark, source_dir, new_work_dir(spark, "country_sales_reconcile_merge"))
    merge_into_sales_table(table, current_countries(spark, source_dir))
    return summing_state(table.read())


# Named readers.


def _readers(positions: DataFrame, table: str, last_commit: Column, first_commit: Column) -> DataFrame:
    """Readers of ``table`` with ``start``, the first commit each will read, and one row per
    bucket of commits from there to the last commit."""
    start = F.coalesce(F.col("next_batch_id"), first_commit)
    first_b = floor_div(start, POSITION_BUCKET)
    last_b = floor_div(last_commit, POSITION_BUCKET)
    buckets = F.when(first_b <= last_b, F.sequence(first_b, last_b)).otherwise(F.array().cast("array<bigint>"))
    return (
        positions.where(F.col("table_name") == table)
        .withColumn("start", start)
        .select("consumer_id", "start", F.explode(buckets).alias("__b"))
    )


def resume_reads(log: DataFrame, positions: DataFrame, table: str = TABLE) -> DataFrame:
    """Rows each named reader reads next from its saved position (one per ``seq``).

    The range condition ``batch_id >= start`` becomes an equi-join on buckets of commits
    followed by a filter, so no nested-loop join is planned.
    """
    rows = unique_rows(log).withColumn("__b", floor_div(F.col("batch_id"), POSITION_BUCKET))
    readers = _readers(positions, table, log.select(F.max("batch_id")).scalar(), log.select(F.min("batch_id")).scalar())
    joined = readers.join(rows, "__b").where(F.col("batch_id") >= F.col("start"))
    return joined.select("consumer_id", "seq", "batch_id", "row_kind", KEY, *VALUES)


class ReaderPositions:
    """Where each named reader goes on, kept on shared storage.

    A position is saved as a commit of its own after its rows were read, so a reader that fails
    in between starts again from the last saved one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.saved = SharedTable(spark, path, CONSUMER_POSITIONS)

    def current(self) -> DataFrame:
        """The last saved position of every reader."""
        fields = CONSUMER_POSITIONS.fieldNames()
        # A reader never moves back.
        last = F.max_by(F.struct(*fields), F.struct("next_batch_id", "saved_at"))
        return self.saved.read().groupBy("consumer_id").agg(last.alias("p")).select("p.*")

    def save(self, positions: DataFrame) -> None:
        """Save the positions of some readers; those of the others stay."""
        self.saved.append_from(lambda *_: positions.select(*CONSUMER_POSITIONS.fieldNames()), "readers")


def catch_up(log: DataFrame, positions: ReaderPositions, deliver: Callable[[DataFrame], None], table: str = TABLE) -> None:
    """Let every reader of ``table`` read on to the end of ``log``, then save where each stopped.

    ``deliver`` is given the rows of all readers, with ``consumer_id``, and returns once they are
    safe. If it fails, no position has changed. Readers with nothing to read keep their position.
    """
    before = positions.current().persist()
    end = F.lit(log.agg(F.max("batch_id")).first()[0]).cast("bigint")
    # What is committed to the log meanwhile is read the next time.
    deliver(resume_reads(log.where(F.col("batch_id") <= end), before, table))
    moved = before.where((F.col("table_name") == table) & (F.coalesce("next_batch_id", end) <= end))
    positions.save(moved.withColumns({"next_batch_id": end + 1, "saved_at": F.current_timestamp()}))
    before.unpersist()


def _readers_run(spark: SparkSession, source_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Let the saved readers catch up once: (what they read, their positions afterwards)."""
    work = new_work_dir(spark, job)
    positions = ReaderPositions(spark, f"{work}/positions")
    positions.saved.adopt(table_path(source_dir, "consumer_positions"))
    catch_up(_log(spark, source_dir), positions, lambda rows: rows.write.parquet(f"{work}/read"))
    return spark.read.parquet(f"{work}/read"), positions.current()


def consumer_resume_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each named reader of the sales table reads when it resumes; its position is saved after."""
    return _readers_run(spark, source_dir, "consumer_resume_read")[0]


def consumer_positions_saved(spark: SparkSession, source_dir: str) -> DataFrame:
    """The position of every named reader once those of the sales table have caught up."""
    return _readers_run(spark, source_dir, "consumer_positions_saved")[1].drop("saved_at")


def reader_lag(log: DataFrame, positions: DataFrame, table: str = TABLE) -> DataFrame:
    """Per reader: commits and rows still to read; NULL for readers of other tables."""
    per_commit = (
        log.groupBy("batch_id")
        .agg(F.count_distinct("seq").alias("n"))
        .withColumn("__b", floor_div(F.col("batch_id"), POSITION_BUCKET))
    )
    readers = _readers(positions, table, log.select(F.max("batch_id")).scalar(), log.select(F.min("batch_id")).scalar())
    pending = (
        readers.join(per_commit, "__b")
        .where(F.col("batch_id") >= F.col("start"))
        .groupBy("consumer_id")
        .agg(F.count(F.lit(1)).alias("pending_commits"), F.sum("n").alias("pending_rows"))
    )
    mine = F.col("table_name") == table
    zero = F.lit(0).cast("bigint")
    return positions.join(pending, "consumer_id", "left").select(
        "consumer_id",
        "next_batch_id",
        F.when(mine, F.coalesce("pending_commits", zero)).alias("pending_commits"),
        F.when(mine, F.coalesce("pending_rows", zero)).cast("bigint").alias("pending_rows"),
    )


def consumer_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each named reader of the sales table is behind its latest commit."""
    return reader_lag(_log(spark, source_dir), read_table(spark, source_dir, "consumer_positions"))


# Retention.


def _commits(log: DataFrame) -> DataFrame:
    return log.groupBy("batch_id").agg(F.max("batch_ts").alias("batch_ts"))


def _hold(positions: DataFrame, table: str = TABLE) -> Column:
    return positions.where(F.col("table_name") == table).select(F.min("next_batch_id")).scalar()


def expiring_commits(
    log: DataFrame,
    positions: DataFrame,
    ttl_seconds: int = TTL_SECONDS,
    limit: int | None = EXPIRE_LIMIT,
    min_keep: int = MIN_KEEP,
    max_keep: int = MAX_KEEP,
) -> DataFrame:
    """Commits of the sales table one retention run expires (all eligible if ``limit`` is None)."""
    commits = _commits(log)
    now = log.select(F.max("batch_ts")).scalar()
    eligible = eligible_commits(commits, now, ttl_seconds, min_keep, max_keep, _hold(positions))
    return expire_run(eligible, limit)


def expire_country_sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits of the sales table that expire in one retention run."""
    return expiring_commits(_log(spark, source_dir), read_table(spark, source_dir, "consumer_positions"))


def expire_history_until_stable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every commit that repeated runs of 100 expire until none is left: the runs remove the
    oldest eligible commits 100 at a time and the eligible set does not change between them,
    so their union is the whole eligible set, computed in one pass."""
    return expiring_commits(_log(spark, source_dir), read_table(spark, source_dir, "consumer_positions"), limit=None)


def retained_rows(log: DataFrame, expired: DataFrame) -> DataFrame:
    """The table after a retention run: expired commits folded into a base of ``+I`` rows at
    the last expired commit, later rows kept unchanged (one per ``seq``)."""
    m = expired.select(F.max("batch_id")).scalar()
    m_ts = log.where(F.col("batch_id") == m).select(F.max("batch_ts")).scalar()
    first_seq = log.select(F.min("seq")).scalar()
    return fold_through(log, m, m_ts, first_seq)


def fold_through(log: DataFrame, m: Column, m_ts: Column, first_seq: Column) -> DataFrame:
    """The rows of ``log`` with commits up to ``m`` folded into one ``+I`` row per present
    country (commit ``m``, time ``m_ts``, ``seq`` values below ``first_seq``); later rows kept
    unchanged, one per ``seq``. A NULL ``m`` folds nothing.

    The base is one row per country, so numbering it in one ordered pass is bounded by the
    key count.
    """
    rows = unique_rows(log).select(*LOG_COLUMNS)
    base = summing_state(log.where(F.col("batch_id") <= m))
    n = F.row_number().over(Window.orderBy(F.col(KEY)))
    base_rows = base.select(
        (first_seq - n).cast("bigint").alias("seq"),
        m.cast("bigint").alias("batch_id"),
        m_ts.alias("batch_ts"),
        F.lit("+I").alias("row_kind"),
        KEY,
        *VALUES,
    )
    kept = rows.where(m.isNull() | (F.col("batch_id") > m))
    return base_rows.unionByName(kept)


def retained_country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales table's rows after one retention run, written to a new location and read back."""
    log, location = _log(spark, source_dir), new_work_dir(spark, "retained_country_sales")
    kept = retained_rows(log, expiring_commits(log, read_table(spark, source_dir, "consumer_positions")))
    kept.write.parquet(location)
    return spark.read.schema(COUNTRY_SALES_LOG).parquet(location)


def compact_sales_table(
    spark: SparkSession, log: DataFrame, positions: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Rewrite the table into one row per country of its current totals, in few files, and
    expire history older than 10 minutes (at most 100 commits, none a reader still needs).

    Writes ``state`` (the compacted rows) and ``history`` (the retained rows) below
    ``out_dir``, a new location; readers switch to it once both are written. Returns both,
    read back.
    """
    state = summing_state(log)
    history = retained_rows(log, expiring_commits(log, positions, COMPACT_TTL_SECONDS, EXPIRE_LIMIT))
    state.hint("rebalance").write.mode("errorifexists").parquet(f"{out_dir}/state")
    history.write.mode("errorifexists").parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/state"), spark.read.parquet(f"{out_dir}/history")


def country_sales_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compaction of the sales table into one row per country, with expiry of old history."""
    state, _ = compact_sales_table(
        spark,
        _log(spark, source_dir),
        read_table(spark, source_dir, "consumer_positions"),
        new_work_dir(spark, "country_sales_compact"),
    )
    return state


# Reference SQL (DuckDB), stating what the jobs above return.

# The stored rows once each, numbered in (batch_id, seq) order per country, with the position
# of each country's last reset.
_FOLD_CTE = """
uniq AS (SELECT DISTINCT * FROM country_sales_log WHERE batch_id <= {n}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY batch_id, seq) AS rn FROM uniq),
resets AS (SELECT country, max(CASE WHEN row_kind = '-D' THEN rn END) AS last_d FROM numbered GROUP BY country),
state AS (
    SELECT n.country, CAST(sum(n.total) AS BIGINT) AS total, CAST(sum(n.orders_count) AS BIGINT) AS orders_count
    FROM numbered n JOIN resets r USING (country)
    WHERE n.row_kind = '+I' AND n.rn > coalesce(r.last_d, 0)
    GROUP BY n.country
)
"""

COUNTRY_SALES_STATE_SQL = "WITH" + _FOLD_CTE.format(n="9223372036854775807") + "SELECT * FROM state"

COUNTRY_SALES_AS_OF_SQL = "WITH" + _FOLD_CTE.format(n="30239") + "SELECT * FROM state"

_MERGE_CTE = "WITH" + _FOLD_CTE.format(n="9223372036854775807") + "," + shoppers.SHOPPER_RECORDS_CTE + """,
source AS (SELECT DISTINCT country FROM current WHERE country IS NOT NULL)
"""

MERGE_INSERT_MISSING_COUNTRIES_SQL = _MERGE_CTE + """
SELECT * FROM state
UNION ALL
SELECT country, 0, 0 FROM source WHERE country NOT IN (SELECT country FROM state)
"""

MERGE_DELETE_STALE_COUNTRIES_SQL = _MERGE_CTE + """
SELECT * FROM state WHERE country IN (SELECT country FROM source)
"""

MERGE_CHANGES_SQL = _MERGE_CTE + """
SELECT '-D' AS row_kind, country, total, orders_count FROM state WHERE country NOT IN (SELECT country FROM source)
UNION ALL
SELECT '+I', country, 0, 0 FROM source WHERE country NOT IN (SELECT country FROM state)
"""

COUNTRY_SALES_RECONCILE_MERGE_SQL = _MERGE_CTE + """
SELECT * FROM state WHERE country IN (SELECT country FROM source)
UNION ALL
SELECT country, 0, 0 FROM source WHERE country NOT IN (SELECT country FROM state)
"""

CONSUMER_RESUME_READ_SQL = """
WITH uniq AS (SELECT DISTINCT * FROM country_sales_log)
SELECT p.consumer_id, u.seq, u.batch_id, u.row_kind, u.country, u.total, u.orders_count
FROM consumer_positions p
JOIN uniq u ON u.batch_id >= coalesce(p.next_batch_id, (SELECT min(batch_id) FROM uniq))
WHERE p.table_name = 'country_sales_log'
"""

CONSUMER_POSITIONS_SAVED_SQL = """
WITH last AS (SELECT max(batch_id) AS b FROM country_sales_log)
SELECT consumer_id, table_name,
       CASE WHEN table_name = 'country_sales_log' AND b IS NOT NULL AND (next_batch_id IS NULL OR next_batch_id <= b)
            THEN b + 1 ELSE next_batch_id END AS next_batch_id
FROM consumer_positions, last
"""

CONSUMER_LAG_SQL = """
WITH uniq AS (SELECT DISTINCT seq, batch_id FROM country_sales_log)
SELECT p.consumer_id, p.next_batch_id,
       CASE WHEN p.table_name = 'country_sales_log' THEN (
           SELECT count(DISTINCT batch_id) FROM uniq
           WHERE batch_id >= coalesce(p.next_batch_id, (SELECT min(batch_id) FROM uniq))) END AS pending_commits,
       CASE WHEN p.table_name = 'country_sales_log' THEN (
           SELECT count(DISTINCT seq) FROM uniq
           WHERE batch_id >= coalesce(p.next_batch_id, (SELECT min(batch_id) FROM uniq))) END AS pending_rows
FROM consumer_positions p
"""

_ELIGIBLE_CTE = """
WITH commits AS (SELECT batch_id, max(batch_ts) AS batch_ts FROM country_sales_log GROUP BY batch_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY batch_id DESC) AS rk FROM commits),
now AS (SELECT max(batch_ts) AS t FROM country_sales_log),
hold AS (SELECT min(next_batch_id) AS h FROM consumer_positions WHERE table_name = 'country_sales_log'),
eligible AS (
    SELECT batch_id, batch_ts FROM ranked, now, hold
    WHERE (rk > 5 OR (rk > 1 AND epoch_us(now.t) - epoch_us(batch_ts) > 60000000))
      AND (hold.h IS NULL OR batch_id < hold.h)
)
"""

EXPIRE_COUNTRY_SALES_HISTORY_SQL = _ELIGIBLE_CTE + "SELECT * FROM eligible ORDER BY batch_id LIMIT 100"

EXPIRE_HISTORY_UNTIL_STABLE_SQL = _ELIGIBLE_CTE + "SELECT * FROM eligible"
