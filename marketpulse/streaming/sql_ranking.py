"""The trending-items job in SQL over a streaming view, emitted as add/retract rows.

The typed behaviour stream (with ``ts`` as its event-time column) is
registered as a view; SQL counts views per sliding window and item in
update mode, so a count is re-emitted whenever late rows revise it.  Each
micro-batch upserts the changed counts, re-ranks the touched windows in SQL
over the stored counts, and compares each touched window's new ranking with
its previous one: rows that appear are adds (``is_add`` true), rows that
disappear are retractions.  Replaying the changelog in batch order rebuilds
every ranking; its net content is the ranking itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .io import KeyedTable, start

COUNT_SQL = """
SELECT item_id, window(ts, '{size}', '{slide}').end AS window_end, count(*) AS cnt
FROM {view} WHERE behavior = 'pv'
GROUP BY item_id, window(ts, '{size}', '{slide}')
"""

RANK_SQL = """
SELECT window_end, item_id, cnt, row_num FROM (
  SELECT window_end, item_id, cnt,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS INT) AS row_num
  FROM {view}
) WHERE row_num <= {n}
"""


def hot_items_sql_changes(behavior: DataFrame, folder: str, checkpoint: str, n: int = 5, size: str = "1 hour",
                          slide: str = "5 minutes", delay: str = "0 seconds", view: str = "behavior_stream",
                          available_now: bool = False) -> StreamingQuery:
    """Start the SQL ranking; changes go to ``folder/changes``, current rankings to ``folder/ranking``."""
    spark = behavior.sparkSession
    behavior.withWatermark("ts", delay).createOrReplaceTempView(view)
    counts = spark.sql(COUNT_SQL.format(view=view, size=size, slide=slide))
    count_table = KeyedTable(f"{folder}/counts", ["window_end", "item_id"])
    ranking_table = KeyedTable(f"{folder}/ranking", ["window_end"])
    changes_path = f"{folder}/changes"

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        count_table.write_batch(batch.select("window_end", "item_id", "cnt"), batch_id)
        touched = batch.select("window_end").distinct()
        current = count_table.read(session, before=batch_id + 1).join(touched, "window_end", "left_semi")
        current.createOrReplaceTempView("_touched_counts")
        ranked = session.sql(RANK_SQL.format(view="_touched_counts", n=int(n)))
        new = ranked.groupBy("window_end").agg(
            F.array_sort(F.collect_list(F.struct("row_num", "item_id", "cnt"))).alias("rows"))
        # A batch that runs again compares with the ranking before it, not with its own.
        old = (ranking_table.read(session, before=batch_id).join(touched, "window_end", "left_semi")
               if batch_id > 0 else new.where(F.lit(False)))
        new_rows = new.select("window_end", F.explode("rows").alias("r"))
        old_rows = old.select("window_end", F.explode("rows").alias("r"))
        adds = new_rows.exceptAll(old_rows).withColumn("is_add", F.lit(True))
        retracts = old_rows.exceptAll(new_rows).withColumn("is_add", F.lit(False))
        changes = adds.unionByName(retracts).select("window_end", "r.item_id", "r.cnt", "r.row_num", "is_add")
        changes.write.mode("overwrite").parquet(f"{changes_path}/batch={batch_id}")
        ranking_table.write_batch(new, batch_id)

    return start(counts, checkpoint, mode="update", batch=publish, available_now=available_now)


def net_ranking(spark, folder: str) -> DataFrame:
    """Net content of the changelog: adds minus retractions, ``item_id, window_end, cnt, row_num``."""
    changes = spark.read.parquet(f"{folder}/changes")
    signed = changes.withColumn("_s", F.when(F.col("is_add"), 1).otherwise(-1))
    net = signed.groupBy("window_end", "item_id", "cnt", "row_num").agg(F.sum("_s").alias("_n"))
    return net.where(F.col("_n") > 0).select("item_id", "window_end", "cnt", "row_num")
