"""The trades table as of any moment, from its change logs.

An INSERT or UPDATE starts a version of its trade unless it repeats the open one; a DELETE only
ends it.  Whether a change starts a version depends on the change before it alone, so versions
come from neighbouring rows: ``operators.ordered`` finds these per trade and offset range, and a
trade with very many changes is spread over several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import following_first, number_bucket, preceding_last, running_sum
from ..session import staged
from ..sources.changelog import TRADE_FIELDS, change_elements, message_millis
from ..sources.tables import read_table

TRADE_LOGS = ("trade_binlog", "trade_binlog_numeric")
OFFSET_BUCKET = 1 << 22
KEYS, ORDER = ["source", "id"], ["offset", "pos"]


def change_versions(changes: DataFrame, fields: list[str]) -> DataFrame:
    """One row per version of each ``(source, id)`` from ``offset, pos, es, dml_type, *fields``.

    Returns ``source, id, version, *fields, from_offset, to_offset, valid_from, valid_to``.
    """
    bucket = number_bucket("offset", OFFSET_BUCKET)
    acting = changes.where(F.col("id").isNotNull() & F.col("dml_type").isin("INSERT", "UPDATE", "DELETE"))
    acting = acting.select(*KEYS, *ORDER, "es", F.when(F.col("dml_type") != "DELETE", F.struct(*fields)).alias("_row"))
    seen = preceding_last(staged(acting, "changes"), KEYS, ORDER, bucket, ["_row"], out="_before")
    bounds = seen.where(~F.col("_row").eqNullSafe(F.col("_before._row"))).drop("_before")
    bounds = staged(bounds.withColumn("_starts", F.col("_row").isNotNull().cast("int")), "version-bounds")
    numbered = running_sum(bounds, "_starts", ORDER, bucket, KEYS, out="_version")
    ended = following_first(staged(numbered, "versions"), KEYS, ORDER, bucket, ["es"], out="_end")
    return ended.where(F.col("_starts") == 1).select(
        *KEYS, F.col("_version").cast("int").alias("version"), *[F.col(f"_row.{c}").alias(c) for c in fields],
        F.col("offset").alias("from_offset"), F.col("_end.offset").alias("to_offset"),
        F.col("es").alias("valid_from"), F.col("_end.es").alias("valid_to"))


def trade_history(spark: SparkSession, data_dir: str, logs: tuple[str, ...] = TRADE_LOGS) -> DataFrame:
    """Every version of every trade with its validity; ``source`` is the change log it comes from."""
    parts = []
    for name in logs:
        messages = read_table(spark, data_dir, name).withColumn("es", message_millis())
        parts.append(change_elements(messages, TRADE_FIELDS, keep=("es",)).withColumn("source", F.lit(name)))
    return change_versions(reduce(DataFrame.unionByName, parts), [c for c in TRADE_FIELDS if c != "id"])


_FIELDS = [c for c in TRADE_FIELDS if c != "id"]

# Bare numbers are put in quotes first, because a JSON number would lose its text.
TRADE_HISTORY_SQL = """
WITH m AS (
  SELECT 'trade_binlog' AS source, "offset", value FROM trade_binlog
  UNION ALL SELECT 'trade_binlog_numeric', "offset", value FROM trade_binlog_numeric),
o AS (SELECT * FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'),
e AS (
  SELECT source, "offset", p.i AS pos, json_extract_string(value, '$.type') AS type,
         CASE WHEN json_type(value, '$.es') IN ('BIGINT', 'UBIGINT')
              THEN make_timestamptz(CAST(json_extract(value, '$.es') AS BIGINT) * 1000) END AS es,
         json_extract(regexp_replace(value, '("[a-z_]+":)(-?[0-9][0-9.eE+-]*)', '\\1"\\2"', 'g'), '$.data[' || p.i || ']') AS el
  FROM o, LATERAL range(0, CAST(json_array_length(value, '$.data') AS BIGINT)) AS p(i)),
x AS (
  SELECT source, json_extract_string(el, '$.id') AS id, "offset", pos, es,
         CASE WHEN type <> 'DELETE' THEN [""" + ", ".join(f"json_extract_string(el, '$.{c}')" for c in _FIELDS) + """] END AS row
  FROM e WHERE json_type(el) = 'OBJECT' AND type IN ('INSERT', 'UPDATE', 'DELETE')),
b AS (
  SELECT *, lag(row) OVER k AS before FROM x WHERE id IS NOT NULL WINDOW k AS (PARTITION BY source, id ORDER BY "offset", pos)),
v AS (
  SELECT *, lead("offset") OVER k AS to_offset, lead(es) OVER k AS valid_to, count(row) OVER k AS version
  FROM b WHERE row IS DISTINCT FROM before WINDOW k AS (PARTITION BY source, id ORDER BY "offset", pos))
SELECT source, id, CAST(version AS INTEGER) AS version, """ + ", ".join(
    f"row[{i + 1}] AS {c}" for i, c in enumerate(_FIELDS)) + """,
       "offset" AS from_offset, to_offset, es AS valid_from, valid_to
FROM v WHERE row IS NOT NULL
"""
