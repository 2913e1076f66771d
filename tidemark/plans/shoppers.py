"""Shopper table jobs: the change feed decoded, the keyed table it keeps, and its history.

Inputs are the source table's snapshot (``shopper_snapshot``) and its captured change log
(``shopper_cdc``). Snapshot rows are inserts of commit 0 with ``seq`` 0, visible from the
start; a change row is visible from its record's arrival. Per id the greatest ``seq`` wins,
so arrival order never overrides the source's log order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import FROM_START, MICROS_PER_SECOND, commit_of, epoch_micros
from tidemark.operators.changelog import diff_rows
from tidemark.operators.keyed import distinct_keys, latest_by_key
from tidemark.operators.prefix import Running, running_by_key
from tidemark.operators.versions import change_points, versions
from tidemark.sources.cdc import (
    classify_records,
    decode_changes,
    record_keys,
    reject_records,
    snapshot_changes,
)
from tidemark.sources.tables import read_table

VALUES = ["name", "country", "postal_code"]
COLUMNS = ["id", *VALUES]

# Width of the time buckets that split a hot shopper's history across tasks.
BUCKET_SECONDS = 900
# The same width in commits of 10 s.
BUCKET_COMMITS = 90
# Log positions that one task holds of a hot shopper.
LOG_BUCKET = 100_000


def change_rows(snapshot: DataFrame, cdc: DataFrame) -> DataFrame:
    """Snapshot and decoded change rows with ``at``, the microsecond instant each became
    visible (:data:`FROM_START` for snapshot rows), and ``batch_id``, its commit."""
    snap = snapshot_changes(snapshot).select(
        *COLUMNS, "seq", "row_kind", F.lit(FROM_START).cast("bigint").alias("at"), "batch_id"
    )
    dec = decode_changes(cdc).select(
        *COLUMNS, "seq", "row_kind", epoch_micros("arrived_at").alias("at"), "batch_id"
    )
    return snap.unionByName(dec)


def folded_history(rows: DataFrame, cut: Column) -> DataFrame:
    """Change rows with all that arrived up to ``cut`` (microseconds) folded into one row per id.

    The visible row is the one with the greatest ``seq`` so far, so at every instant from the cut
    on, the folded history gives the same rows. The folded row has no arrival, like those of the
    snapshot; a delete stays one, as an older record that arrives later must not revive the id.
    """
    old = F.col("arrived_at").isNull() | F.coalesce(epoch_micros("arrived_at") <= cut, F.lit(False))
    fields = ["seq", *[c for c in rows.columns if c not in ("id", "seq", "arrived_at")]]
    last = rows.where(old).groupBy("id").agg(F.max(F.struct(*fields)).alias("__last")).select("id", "__last.*")
    return last.withColumn("arrived_at", F.lit(None).cast("timestamp")).select(*rows.columns).unionByName(rows.where(~old))


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "shopper_snapshot"), read_table(spark, source_dir, "shopper_cdc")


def shopper_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instants at which a shopper's visible row changes (see :func:`change_points`)."""
    return change_points(change_rows(*_inputs(spark, source_dir)), "id", "at", VALUES, BUCKET_SECONDS * MICROS_PER_SECOND)


def shopper_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source table's rows, read with its own schema, as ``+I`` rows of commit 0."""
    return snapshot_changes(read_table(spark, source_dir, "shopper_snapshot"))


def shopper_cdc_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured inserts, updates and deletes as ordered change rows; bad records give none."""
    return decode_changes(read_table(spark, source_dir, "shopper_cdc"))


def shopper_cdc_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured records that cannot be decoded, quarantined with a reason."""
    return reject_records(read_table(spark, source_dir, "shopper_cdc"))


def current_shoppers_from(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, ["id"], ["seq"], VALUES)


def current_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shopper table now: the latest change per id, deleted ids dropped."""
    return current_shoppers_from(change_rows(*_inputs(spark, source_dir)))


def current_shoppers_as_of(spark: SparkSession, source_dir: str, t: str = "2026-03-05T12:00:00Z") -> DataFrame:
    """Time travel: the shopper table as visible at instant ``t`` (records arrived by then)."""
    rows = change_rows(*_inputs(spark, source_dir))
    cut = F.unix_micros(F.to_timestamp(F.lit(t)))
    return current_shoppers_from(rows.where(F.col("at") <= cut))


def current_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL countries of current shoppers, as exact text."""
    return distinct_keys(current_shoppers(spark, source_dir), ["country"])


def shopper_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shopper's visible rows with validity intervals ``[valid_from, valid_to)``."""
    return versions(shopper_points(spark, source_dir), "id", "at", VALUES, BUCKET_SECONDS * MICROS_PER_SECOND)


def shopper_country_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shoppers whose visible country changed from one version to the next, and when."""
    p = shopper_points(spark, source_dir)
    moved = p.where(
        F.col("prev").isNotNull()
        & F.col("cur").isNotNull()
        & ~F.col("prev.country").eqNullSafe(F.col("cur.country"))
    )
    return moved.select(
        "id",
        F.timestamp_micros(F.col("at")).alias("moved_at"),
        F.col("prev.country").alias("old_country"),
        F.col("cur.country").alias("new_country"),
    )


def log_breaks(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Records that contradict the log before them: an update or delete of a row that is
    ``missing`` or ``different``, or an insert of one ``existing``.

    Each record is compared with the row that its id had just before it in the log, whatever the
    order of arrival. ``last_pos`` is the record before it with that id: a lost change would lie
    between the two. A hot id's log is split by position.
    """
    held = F.struct("seq", "row_kind", *VALUES).alias("row")
    classified = classify_records(records).where(F.col("reason").isNull())
    changes = decode_changes(records).select("id", F.col("pos").alias("at"), held, F.col("pos").alias("row_pos"))
    existing = snapshot_changes(snapshot).select("id", F.lit(-1).cast("bigint").alias("at"), held)
    op, before = F.col("rec.op"), F.col("rec.before")
    checked = classified.where(op != "r").select(
        F.when(op == "c", F.col("rec.after.id")).otherwise(before["id"]).alias("id"),
        F.col("pos").alias("at"),
        op.alias("op"),
        F.struct(*[before[v].alias(v) for v in VALUES]).alias("before"),
    )
    rows = changes.unionByName(existing, allowMissingColumns=True).unionByName(checked, allowMissingColumns=True)
    earlier = [Running("held", "row", inclusive=False), Running("last_pos", "row_pos", inclusive=False)]
    known = running_by_key(rows, ["id"], "at", earlier, LOG_BUCKET).where(F.col("op").isNotNull())
    present = F.coalesce(F.col("held.row_kind").isin("+I", "+U"), F.lit(False))
    same = F.struct(*[F.col(f"held.{v}").alias(v) for v in VALUES]).eqNullSafe(F.col("before"))
    problem = F.when(F.col("op") == "c", F.when(present, "existing")).when(~present, "missing").when(~same, "different")
    return known.select(F.col("at").alias("pos"), "id", problem.alias("problem"), "last_pos").where("problem is not null")


def shopper_log_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the shopper change log contradicts itself: signs of lost or damaged changes."""
    return log_breaks(*_inputs(spark, source_dir))


def cdc_late_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that arrived after a record of the same shopper with a greater position."""
    keys = record_keys(classify_records(read_table(spark, source_dir, "shopper_cdc")))
    keys = keys.withColumn("__at", epoch_micros("arrived_at"))
    newest = running_by_key(
        keys,
        ["id"],
        "__at",
        [Running("newest_pos", "pos", "max", forward=True, inclusive=False)],
        BUCKET_SECONDS * MICROS_PER_SECOND,
    )
    return newest.where(F.col("newest_pos") > F.col("pos")).select("pos", "id", "arrived_at", "newest_pos")


def cdc_duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions delivered more than once, with their copy count and first arrival."""
    cdc = read_table(spark, source_dir, "shopper_cdc")
    per_pos = cdc.groupBy("pos").agg(F.count(F.lit(1)).alias("copies"), F.min("arrived_at").alias("first_arrived_at"))
    return per_pos.where(F.col("copies") > 1)


def shopper_batch_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival commit: records read (malformed included), change rows, latest arrival."""
    cdc = read_table(spark, source_dir, "shopper_cdc")
    stats = (
        cdc.withColumn("batch_id", commit_of("arrived_at"))
        .groupBy("batch_id")
        .agg(F.count_distinct("pos").alias("records"), F.max("arrived_at").alias("last_arrived_at"))
    )
    rows = decode_changes(cdc).groupBy("batch_id").agg(F.count(F.lit(1)).alias("change_rows"))
    return stats.join(rows, "batch_id", "left").select(
        "batch_id",
        "records",
        F.coalesce(F.col("change_rows"), F.lit(0)).cast("bigint").alias("change_rows"),
        "last_arrived_at",
    )


def shopper_changelog_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sync's input changelog: every snapshot and decoded change row, unreduced."""
    snapshot, cdc = _inputs(spark, source_dir)
    cols = ["batch_id", "seq", "row_kind", *COLUMNS]
    return snapshot_changes(snapshot).select(*cols).unionByName(decode_changes(cdc).select(*cols))


def lookup_changelog_from(rows: DataFrame) -> DataFrame:
    """Changelog derived per commit by comparing each commit's table with the previous one."""
    points = change_points(rows, "id", "batch_id", VALUES, BUCKET_COMMITS)
    return points.select("batch_id", "id", F.inline(diff_rows(F.col("prev"), F.col("cur"), VALUES))).select(
        "batch_id", "row_kind", *COLUMNS
    )


def shopper_cdc_sync_lookup_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shopper sync's changelog derived by looking up each changed id's previous row."""
    return lookup_changelog_from(change_rows(*_inputs(spark, source_dir)))


# Reference SQL (DuckDB, over the tables as views of the same names), stating what the jobs
# above return; the tests compare the jobs with it.

# Distinct captured records, parsed, with the images that hold an integer id.
SHOPPER_RECORDS_CTE = """
records AS (
    SELECT pos, arrived_at, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                                 THEN CAST(payload AS JSON) END AS p
    FROM (SELECT DISTINCT pos, arrived_at, payload FROM shopper_cdc)
),
parsed AS (
    SELECT pos, arrived_at, p ->> '$.op' AS op,
           CASE WHEN json_type(p, '$.before') = 'OBJECT' AND json_type(p, '$.before.id') IN ('BIGINT', 'UBIGINT')
                THEN p -> '$.before' END AS b,
           CASE WHEN json_type(p, '$.after') = 'OBJECT' AND json_type(p, '$.after.id') IN ('BIGINT', 'UBIGINT')
                THEN p -> '$.after' END AS a
    FROM records WHERE p IS NOT NULL
),
good AS (
    SELECT * FROM parsed
    WHERE (op IN ('r', 'c') AND a IS NOT NULL) OR (op = 'd' AND b IS NOT NULL)
       OR (op = 'u' AND a IS NOT NULL AND b IS NOT NULL)
),
images AS (
    SELECT pos, 2 * pos + 1 AS seq,
           CASE WHEN op IN ('r', 'c') THEN '+I'
                WHEN CAST(a ->> '$.id' AS BIGINT) <> CAST(b ->> '$.id' AS BIGINT) THEN '+I' ELSE '+U' END AS row_kind,
           a AS img, arrived_at
    FROM good WHERE op IN ('r', 'c', 'u')
    UNION ALL
    SELECT pos, 2 * pos,
           CASE WHEN op = 'd' THEN '-D'
                WHEN CAST(a ->> '$.id' AS BIGINT) <> CAST(b ->> '$.id' AS BIGINT) THEN '-D' ELSE '-U' END,
           b, arrived_at
    FROM good WHERE op IN ('u', 'd')
),
decoded AS (
    SELECT pos, seq, row_kind, CAST(img ->> '$.id' AS BIGINT) AS id, img ->> '$.name' AS name,
           img ->> '$.country' AS country, img ->> '$.postal_code' AS postal_code, arrived_at,
           CAST(floor(epoch_us(arrived_at) / 10000000) AS BIGINT) AS batch_id
    FROM images
),
all_rows AS (
    SELECT id, name, country, postal_code, '+I' AS row_kind, CAST(0 AS BIGINT) AS seq,
           CAST(NULL AS TIMESTAMPTZ) AS arrived_at, CAST(0 AS BIGINT) AS batch_id
    FROM shopper_snapshot
    UNION ALL
    SELECT id, name, country, postal_code, row_kind, seq, arrived_at, batch_id FROM decoded
),
current AS (
    SELECT id, name, country, postal_code FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM all_rows
    ) WHERE rn = 1 AND row_kind IN ('+I', '+U')
)
"""

SHOPPER_SNAPSHOT_CHANGES_SQL = """
SELECT id, name, country, postal_code, '+I' AS row_kind, CAST(0 AS BIGINT) AS batch_id, CAST(0 AS BIGINT) AS seq
FROM shopper_snapshot
"""

SHOPPER_CDC_DECODE_SQL = "WITH" + SHOPPER_RECORDS_CTE + "SELECT * FROM decoded"

SHOPPER_CDC_REJECTS_SQL = """
WITH records AS (
    SELECT pos, arrived_at, payload,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN CAST(payload AS JSON) END AS p
    FROM (SELECT DISTINCT pos, arrived_at, payload FROM shopper_cdc)
),
checked AS (
    SELECT pos, arrived_at, payload, p, p ->> '$.op' AS op,
           json_type(p, '$.before') = 'OBJECT' AS has_b, json_type(p, '$.after') = 'OBJECT' AS has_a,
           coalesce(json_type(p, '$.before.id') IN ('BIGINT', 'UBIGINT'), false) AS b_id,
           coalesce(json_type(p, '$.after.id') IN ('BIGINT', 'UBIGINT'), false) AS a_id
    FROM records
),
labelled AS (
    SELECT pos, arrived_at, payload,
           CASE WHEN payload IS NULL THEN 'null payload'
                WHEN p IS NULL THEN 'not a json object'
                WHEN op IS NULL THEN 'missing op'
                WHEN op NOT IN ('r', 'c', 'u', 'd') THEN 'unknown op'
                WHEN op IN ('u', 'd') AND NOT coalesce(has_b, false) THEN 'before image missing or not an object'
                WHEN op IN ('r', 'c', 'u') AND NOT coalesce(has_a, false) THEN 'after image missing or not an object'
                WHEN op IN ('u', 'd') AND NOT b_id THEN 'before image without integer id'
                WHEN op IN ('r', 'c', 'u') AND NOT a_id THEN 'after image without integer id'
           END AS reason
    FROM checked
)
SELECT * FROM labelled WHERE reason IS NOT NULL
"""

CURRENT_SHOPPERS_SQL = "WITH" + SHOPPER_RECORDS_CTE + "SELECT * FROM current"

CURRENT_COUNTRIES_SQL = "WITH" + SHOPPER_RECORDS_CTE + "SELECT DISTINCT country FROM current WHERE country IS NOT NULL"

CURRENT_SHOPPERS_AS_OF_SQL = (
    "WITH"
    + SHOPPER_RECORDS_CTE
    + """
SELECT id, name, country, postal_code FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM all_rows
    WHERE arrived_at IS NULL OR arrived_at <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
) WHERE rn = 1 AND row_kind IN ('+I', '+U')
"""
)

SHOPPER_CHANGELOG_INPUT_SQL = (
    "WITH" + SHOPPER_RECORDS_CTE + "SELECT batch_id, seq, row_kind, id, name, country, postal_code FROM all_rows"
)

CDC_DUPLICATE_DELIVERIES_SQL = """
SELECT pos, count(*) AS copies, min(arrived_at) AS first_arrived_at
FROM shopper_cdc GROUP BY pos HAVING count(*) > 1
"""

SHOPPER_BATCH_STATS_SQL = (
    "WITH"
    + SHOPPER_RECORDS_CTE
    + """
SELECT s.batch_id, s.records, coalesce(d.change_rows, 0) AS change_rows, s.last_arrived_at
FROM (
    SELECT CAST(floor(epoch_us(arrived_at) / 10000000) AS BIGINT) AS batch_id,
           count(DISTINCT pos) AS records, max(arrived_at) AS last_arrived_at
    FROM shopper_cdc GROUP BY 1
) s LEFT JOIN (SELECT batch_id, count(*) AS change_rows FROM decoded GROUP BY 1) d USING (batch_id)
"""
)

CDC_LATE_RECORDS_SQL = (
    "WITH"
    + SHOPPER_RECORDS_CTE
    + """,
keyed AS (
    SELECT pos, CASE WHEN op IN ('r', 'c') THEN CAST(a ->> '$.id' AS BIGINT) ELSE CAST(b ->> '$.id' AS BIGINT) END AS id,
           arrived_at
    FROM good
)
SELECT k.pos, k.id, k.arrived_at, max(o.pos) AS newest_pos
FROM keyed k JOIN keyed o ON o.id = k.id AND o.pos > k.pos AND o.arrived_at < k.arrived_at
GROUP BY k.pos, k.id, k.arrived_at
"""
)
