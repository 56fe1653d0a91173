"""Change-log (binlog) JSON messages to typed rows.

A message is ``{"type": T, "data": [row, ...], ...}``.  Bare numbers are put in
quotes first, so that ``1.50`` or ``1e2`` keep their text; one variant parse then
gives the type and the fields of every row as text.  An element of ``data`` that is
not an object, such as a text that holds JSON, is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import DATE_TIME_YMD, MINUS_INTEGER, first_failure, strict_decimal, strict_int, strict_long
from ..functions.timecols import millis_ts, parse_at_offset
from ..operators.rows import rows_where
from .lines import split_parsed

#: Skips to the next bare number of a JSON text, passing over whole strings.
BARE_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
               r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])')
USER_FIELDS = ("id", "user_name", "city")
TRADE_FIELDS = ("id", "order_id", "buy_count", "p_id", "total_price", "create_time", "user_id", "order_status")
TRADE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
TRADE_TZ = "+08:00"

USER_COLUMNS = ["offset", "dml_type", *USER_FIELDS]
TRADE_COLUMNS = ["offset", "dml_type", "id", "order_id", "buy_count", "p_id", "total_price", "ts", "user_id",
                 "order_status"]


def envelope(messages: DataFrame, names: tuple[str, ...], value_col: str = "value") -> DataFrame:
    """Adds ``_env`` (type, and data as structs of the text fields ``names``) and the message-level ``_why``.

    The message is parsed as the only element of an array, so that anything after
    its closing brace makes it invalid.  The parse has its own projection, and the
    checks and the field reads reuse it.
    """
    fields = ",".join(f"`{n}`:string" for n in names)
    quoted = F.regexp_replace(F.col(value_col), BARE_NUMBER, '$1"$2"')
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), quoted, F.lit("]"))), "$",
                              f"array<struct<type:string,data:array<struct<{fields}>>>>")
    parsed = messages.withColumn("_all", whole)
    parsed = parsed.withColumn("_env", F.when(F.size("_all") == 1, F.get("_all", F.lit(0)))).drop("_all")
    env = F.col("_env")
    why = first_failure(
        (env.isNotNull(), "not a JSON object"),
        (env["data"].isNotNull(), "data missing or not an array"),
        (F.size(env["data"]) > 0, "data empty"),
    )
    return parsed.withColumn("_why", why)


def convert_trade(fields: Column) -> tuple[list[Column], Column]:
    """Typed trade columns from a struct of text fields, and the reason they fail."""
    id_, order_id, user_id = (strict_long(fields[n], MINUS_INTEGER) for n in ("id", "order_id", "user_id"))
    buy_count = strict_int(fields["buy_count"], MINUS_INTEGER)
    price = strict_decimal(fields["total_price"])
    created = fields["create_time"]
    ts = F.when(created.rlike(DATE_TIME_YMD), parse_at_offset(created, TRADE_TIME_PATTERN, TRADE_TZ))
    cols = [id_.alias("id"), order_id.alias("order_id"), buy_count.alias("buy_count"), fields["p_id"].alias("p_id"),
            price.alias("total_price"), ts.alias("ts"), user_id.alias("user_id"),
            fields["order_status"].alias("order_status")]
    why = first_failure((id_.isNotNull(), "bad id"), (order_id.isNotNull(), "bad order_id"),
                        (user_id.isNotNull(), "bad user_id"), (buy_count.isNotNull(), "bad buy_count"),
                        (price.isNotNull(), "bad total_price"), (ts.isNotNull(), "bad create_time"))
    return cols, why


def parse_user_changes(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Every message with the first changed row's fields and a ``reason`` (null when accepted)."""
    env = envelope(messages, USER_FIELDS, value_col)
    first = env.select("offset", F.col(value_col).alias("value"), "_env", "_why", F.get(F.col("_env.data"), F.lit(0)).alias("_f"))
    why = F.coalesce(F.col("_why"), F.when(F.col("_f").isNull(), F.lit("first row not an object")))
    return first.select("offset", F.col("_env.type").alias("dml_type"), *[F.col("_f")[n].alias(n) for n in USER_FIELDS],
                        "value", why.alias("reason"))


def ingest_user_changes(messages: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` user changes, one row per message from ``data[0]`` only."""
    return split_parsed(parse_user_changes(messages), USER_COLUMNS, on_error, "offset", ("value",))


def user_change_rows(messages: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: one row per object element of ``data``, with its position ``pos``."""
    env = envelope(messages, USER_FIELDS, value_col).withColumnRenamed(value_col, "value").withColumnRenamed("_why", "reason")
    bad = rows_where(env, F.col("reason").isNotNull(), ["offset", "value", "reason"])
    elems = rows_where(env, F.col("reason").isNull(), ["offset", "_env"]).select(
        "offset", F.col("_env.type").alias("dml_type"), F.posexplode(F.col("_env.data")).alias("pos", "_f"))
    rows = elems.where(F.col("_f").isNotNull()).select("offset", F.col("pos").cast("int").alias("pos"), "dml_type",
                        *[F.col("_f")[n].alias(n) for n in USER_FIELDS])
    return rows, bad


def _convert_rows(df: DataFrame, keep: list[str], value: str, prior_why: Column | None) -> DataFrame:
    """Typed trade columns from the ``_f`` text struct, converted once and then checked."""
    cols, _ = convert_trade(F.col("_f"))
    extra = [] if prior_why is None else [prior_why.alias("_prior")]
    typed = df.select(*keep, value, *cols, *extra)
    names = [c for c in TRADE_COLUMNS if c not in ("offset", "dml_type")]
    why = first_failure((F.col("id").isNotNull(), "bad id"), (F.col("order_id").isNotNull(), "bad order_id"),
                        (F.col("user_id").isNotNull(), "bad user_id"), (F.col("buy_count").isNotNull(), "bad buy_count"),
                        (F.col("total_price").isNotNull(), "bad total_price"), (F.col("ts").isNotNull(), "bad create_time"))
    if prior_why is not None:
        why = F.coalesce(F.col("_prior"), why)
    return typed.select(*keep, *names, value, why.alias("reason"))


def parse_trade_changes(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Every message with the first changed trade converted and a ``reason``."""
    env = envelope(messages, TRADE_FIELDS, value_col)
    first = env.select("offset", F.col("_env.type").alias("dml_type"), F.col(value_col).alias("value"), "_why",
                       F.get(F.col("_env.data"), F.lit(0)).alias("_f"))
    return _convert_rows(first, ["offset", "dml_type"], "value", F.col("_why"))


def ingest_trade_changes(messages: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` typed trades, one per message from ``data[0]`` only."""
    return split_parsed(parse_trade_changes(messages), TRADE_COLUMNS, on_error, "offset", ("value",))


def trade_change_rows(messages: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: one typed trade per converting element of ``data``.

    Rejected holds bad messages (``pos`` null) and failing elements alone.
    """
    env = envelope(messages, TRADE_FIELDS, value_col).withColumnRenamed(value_col, "value").withColumnRenamed("_why", "reason")
    bad_messages = rows_where(env, F.col("reason").isNotNull(), ["offset", "value", "reason"]).select(
        "offset", F.lit(None).cast("int").alias("pos"), "value", "reason")
    elems = rows_where(env, F.col("reason").isNull(), ["offset", "value", "_env"]).select(
        "offset", "value", F.col("_env.type").alias("dml_type"), F.posexplode(F.col("_env.data")).alias("pos", "_f"))
    elems = elems.withColumn("pos", F.col("pos").cast("int"))
    typed = _convert_rows(elems, ["offset", "pos", "dml_type"], "value", None)
    good = rows_where(typed, F.col("reason").isNull(), ["offset", "pos", *TRADE_COLUMNS[1:]])
    bad = rows_where(typed, F.col("reason").isNotNull(), ["offset", "pos", "value", "reason"])
    return good, bad_messages.unionByName(bad)


def message_millis(value_col: str = "value") -> Column:
    """The ``es`` of a message, epoch milliseconds, as a timestamp; null unless it is an integer number."""
    es = F.try_variant_get(F.try_parse_json(F.col(value_col)), "$.es", "variant")
    return millis_ts(F.when(F.schema_of_variant(es) == "BIGINT", F.try_variant_get(es, "$", "bigint")))


def change_elements(messages: DataFrame, names: tuple[str, ...], value_col: str = "value",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``offset, *keep, pos, dml_type, *names`` (text) for every object element of well-formed messages."""
    env = rows_where(envelope(messages, names, value_col), F.col("_why").isNull(), ["offset", *keep, "_env"])
    elems = env.select("offset", *keep, F.col("_env.type").alias("dml_type"),
                       F.posexplode(F.col("_env.data")).alias("pos", "_f"))
    return elems.where(F.col("_f").isNotNull()).select("offset", *keep, F.col("pos").cast("int").alias("pos"), "dml_type",
                        *[F.col("_f")[n].alias(n) for n in names])
