"""Text rendering of rankings and metric tuples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .timecols import col_of, utc_text

# Fixed report texts: header label, item and page line labels, and the rule.
REPORT_HEADER = "窗口结束时间："
ITEM_ID_LABEL = "商品ID = "
ITEM_HEAT_LABEL = "热度 = "
PAGE_URL_LABEL = "页面URL = "
PAGE_HEAT_LABEL = "热门度 = "
REPORT_RULE = "=" * 34


def ranking_report(ranked: DataFrame, key_col: str, style: str = "items") -> DataFrame:
    """One text report per window end from ``window_end, rank, <key>, cnt`` rows.

    The ranked lines are gathered per window end; a window holds at most the
    ranking's ``n`` rows, so each group is small by construction.
    """
    if style == "items":
        line = F.concat(F.lit("NO."), F.col("rank").cast("string"), F.lit(":\t" + ITEM_ID_LABEL),
                        F.col(key_col).cast("string"), F.lit("\t" + ITEM_HEAT_LABEL), F.col("cnt").cast("string"),
                        F.lit("\n"))
    elif style == "pages":
        line = F.concat(F.lit("NO"), F.col("rank").cast("string"), F.lit(": \t" + PAGE_URL_LABEL),
                        F.coalesce(F.col(key_col), F.lit("null")), F.lit("\t" + PAGE_HEAT_LABEL),
                        F.col("cnt").cast("string"), F.lit("\n"))
    else:
        raise ValueError(f"unknown report style {style!r}")
    lines = ranked.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("text")))).alias("_lines"))
    body = F.array_join(F.transform(F.col("_lines"), lambda x: x["text"]), "")
    report = F.concat(F.lit(REPORT_HEADER), utc_text(F.col("window_end")), F.lit("\n"), body,
                      F.lit("\n" + REPORT_RULE + "\n\n"))
    return lines.select("window_end", report.alias("report"))


def metric_line(metric, dimension, value) -> Column:
    """``(metric,dimension,value)`` as one text line."""
    return F.concat(F.lit("("), col_of(metric), F.lit(","), col_of(dimension), F.lit(","), col_of(value), F.lit(")"))


def money_text(amount) -> Column:
    """Plain decimal text with exactly two fraction digits and no grouping."""
    return col_of(amount).cast("decimal(38,2)").cast("string")
