"""Decoding of captured database changes into ordered change rows.

A change row is the row image plus ``row_kind`` (``+I``, ``-U``, ``+U``, ``-D``), ``seq`` (the
source's order) and ``batch_id`` (the commit it arrived in). A record at source log position
``p`` uses ``seq = 2p`` for its before image and ``2p + 1`` for its after image, so the two
rows of one update stay in order and every change sorts after the snapshot (``seq = 0``).

Decoding is one pass of built-in expressions (``from_json``, ``when``, ``inline``) per record;
the only shuffle is the removal of records delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import commit_of

IMAGE_FIELDS = ["id", "name", "country", "postal_code"]

IMAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
    ]
)

RECORD = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("before", IMAGE),
        T.StructField("after", IMAGE),
    ]
)

# Operation codes of a captured record: snapshot read, create, update, delete.
OPS = ["r", "c", "u", "d"]


def _reject_reason(payload: Column, rec: Column, obj: Column) -> Column:
    op = rec["op"]
    needs_after = op.isin("r", "c", "u")
    needs_before = op.isin("u", "d")
    return (
        F.when(payload.isNull(), F.lit("null payload"))
        .when(obj.isNull(), F.lit("not a json object"))
        .when(op.isNull(), F.lit("missing op"))
        .when(~op.isin(*OPS), F.lit("unknown op"))
        .when(needs_before & rec["before"].isNull(), F.lit("before image missing or not an object"))
        .when(needs_after & rec["after"].isNull(), F.lit("after image missing or not an object"))
        .when(needs_before & rec["before"]["id"].isNull(), F.lit("before image without integer id"))
        .when(needs_after & rec["after"]["id"].isNull(), F.lit("after image without integer id"))
    )


def classify_records(records: DataFrame) -> DataFrame:
    """One row per distinct ``pos`` with the parsed record and a reject reason (NULL if valid).

    Rows with the same ``pos`` are copies of one record delivered more than once; being
    identical, they collapse in a keys-only hash aggregate. The payload is parsed once, in
    its own projection, and the checks read the parsed columns.
    """
    distinct = records.select("pos", "arrived_at", "payload").distinct()
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # The parser ignores what follows a complete value. Here the value is a list of the payload
    # and its digest, which is found in second place only if the payload is one whole object.
    objects = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
    listed = F.from_json(F.format_string('[%s,{"md5":"%s"}]', "payload", F.md5("payload")), objects, strict)
    parsed = distinct.select(
        "pos",
        "arrived_at",
        "payload",
        F.from_json("payload", RECORD, strict).alias("rec"),
        ((F.size(listed) == 2) & F.get(listed, F.lit(0)).isNotNull() & (F.get(listed, F.lit(1))["md5"] == F.md5("payload"))).alias("__obj"),
    )
    reason = _reject_reason(F.col("payload"), F.col("rec"), F.when(F.col("__obj"), F.lit(True)))
    return parsed.select("pos", "arrived_at", "payload", "rec", reason.alias("reason"))


def _image_row(seq: Column, kind: Column, image: Column) -> Column:
    return F.struct(
        seq.alias("seq"),
        kind.alias("row_kind"),
        *[image[f].alias(f) for f in IMAGE_FIELDS],
    )


def decode_classified(classified: DataFrame, commit_seconds: int = 10) -> DataFrame:
    """Change rows of the well-formed records of :func:`classify_records`' output."""
    ok = classified.where(F.col("reason").isNull())
    op = F.col("rec.op")
    before, after = F.col("rec.before"), F.col("rec.after")
    p2 = F.col("pos") * 2
    id_changed = before["id"] != after["id"]
    before_kind = F.when(op == "d", "-D").when(id_changed, "-D").otherwise("-U")
    after_kind = F.when(op.isin("r", "c"), "+I").when(id_changed, "+I").otherwise("+U")
    before_row = F.when(op.isin("u", "d"), _image_row(p2, before_kind, before))
    after_row = F.when(op.isin("r", "c", "u"), _image_row(p2 + 1, after_kind, after))
    rows = F.filter(F.array(before_row, after_row), lambda r: r.isNotNull())
    return (
        ok.select("pos", "arrived_at", F.inline(rows))
        .withColumn("batch_id", commit_of("arrived_at", commit_seconds))
        .select("pos", "seq", "row_kind", *IMAGE_FIELDS, "arrived_at", "batch_id")
    )


def decode_changes(records: DataFrame, commit_seconds: int = 10) -> DataFrame:
    """Ordered change rows of captured records; malformed records give no rows."""
    return decode_classified(classify_records(records), commit_seconds)


def reject_records(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with a short reason, one row per ``pos``."""
    return classify_records(records).where(F.col("reason").isNotNull()).select(
        "pos", "arrived_at", "payload", "reason"
    )


def record_keys(classified: DataFrame) -> DataFrame:
    """The key each well-formed record changes: the after image's id for inserts, else the before's."""
    op = F.col("rec.op")
    key = F.when(op.isin("r", "c"), F.col("rec.after.id")).otherwise(F.col("rec.before.id"))
    return classified.where(F.col("reason").isNull()).select("pos", key.alias("id"), "arrived_at")


def snapshot_changes(snapshot: DataFrame) -> DataFrame:
    """The source table's existing rows as insert change rows of commit 0, ordered first."""
    return snapshot.select(
        *IMAGE_FIELDS,
        F.lit("+I").alias("row_kind"),
        F.lit(0).cast("bigint").alias("batch_id"),
        F.lit(0).cast("bigint").alias("seq"),
    )
