"""Removal of lines that many documents share.

Distinct lines are counted once over the corpus and go, by hash, into shards.
Each shard is a minimal perfect hash with a fingerprint, a document count and
the last document of every line.  Documents are handled in blocks: a block
looks its distinct line hashes up in the shards and gets back the few that
are too common, so texts are never joined with lines and a line found in a
third of all documents costs one lookup per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.blocks import (WHITESPACE, ascii_lower, block_count, block_of, read_table,
                                    shuffle_partitions)
from marketpulse.llm.line_index import PerfectHash

INDEX_SCHEMA = "shard int, hash binary, fingerprints binary, counts binary, last_docs binary"
BLOCK_BYTES = 16 << 20


def _line_keys(text: str):
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    return F.transform(lines, lambda line: ascii_lower(F.btrim(line, F.lit(WHITESPACE))))


def _hash(key):
    return F.xxhash64(key)


def _fingerprint(key):
    return F.xxhash64(F.lit(1), key)


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = rows["h"].to_numpy()
    table = PerfectHash.build(keys)
    place = table.find(keys)

    def placed(name: str) -> bytes:
        out = np.empty(len(keys), np.int64)
        out[place] = rows[name].to_numpy()
        return out.tobytes()

    return pa.table({"shard": pa.array([rows["shard"][0].as_py()], pa.int32()), "hash": [table.pack()],
                     "fingerprints": [placed("f")], "counts": [placed("n")], "last_docs": [placed("last")]})


def line_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 20,
               shards: int | None = None) -> DataFrame:
    """One row per shard over all distinct lines of at least ``min_length`` characters."""
    shards = shards or shuffle_partitions(docs.sparkSession)
    keys = F.array_distinct(F.filter(_line_keys(text_col), lambda k: F.length(k) >= min_length))
    lines = docs.select(F.coalesce(F.col(id_col), F.lit(-1)).cast("long").alias("d"), F.explode(keys).alias("k"))
    counts = (lines.select("d", _hash(F.col("k")).alias("h"), _fingerprint(F.col("k")).alias("f"))
              .groupBy("h").agg(F.min("f").alias("f"), F.count("*").alias("n"), F.max("d").alias("last")))
    return (counts.withColumn("shard", F.pmod("h", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(_build_shard, INDEX_SCHEMA))


def drop_common_lines(docs: DataFrame, index: DataFrame | None = None, id_col: str = "doc_id",
                      text_col: str = "text", min_docs: int = 3, min_length: int = 20,
                      shards: int | None = None) -> DataFrame:
    """Every row of ``docs`` with common lines taken out of its text, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at both ends and with A-Z lower-cased.
    A line of at least ``min_length`` characters that at least ``min_docs`` rows
    hold stays only in the row with the largest id; all its places there stay.
    A null text is one empty line.  A null id counts as -1.  Rows that repeat an id
    count as documents of their own.  Other columns pass through; ``n_lines`` and
    ``n_dropped`` of the input, if any, are replaced.
    """
    spark = docs.sparkSession
    shards = shards or shuffle_partitions(spark)
    if index is None:
        index = line_index(docs, id_col, text_col, min_length, shards)
    docs = docs.drop("n_lines", "n_dropped")
    blocks = block_count(docs, text_col, BLOCK_BYTES)
    block = block_of(id_col, blocks)
    keys = F.array_distinct(F.filter(_line_keys(text_col), lambda k: F.length(k) >= min_length))
    probes = (docs.select(block.alias("block"), F.explode(keys).alias("k"))
              .select("block", _hash(F.col("k")).alias("h"), _fingerprint(F.col("k")).alias("f")).distinct()
              .withColumn("shard", F.pmod("h", F.lit(shards)).cast("int")))

    def look_up(shard: pa.Table, asked: pa.Table) -> pa.Table:
        empty = asked.select(["block", "h"]).append_column("last", asked["h"])
        if not len(shard) or not len(asked):
            return empty.slice(0, 0)
        row = shard.to_pylist()[0]
        fingerprints, counts, last = (np.frombuffer(row[x], np.int64) for x in ("fingerprints", "counts", "last_docs"))
        place = PerfectHash.unpack(row["hash"]).find(asked["h"].to_numpy())
        at = np.maximum(place, 0)
        common = (place >= 0) & (fingerprints[at] == asked["f"].to_numpy()) & (counts[at] >= min_docs)
        return pa.table({"block": asked["block"].to_numpy()[common], "h": asked["h"].to_numpy()[common],
                         "last": last[at[common]]})

    common = (index.groupBy("shard").cogroup(probes.groupBy("shard"))
              .applyInArrow(look_up, "block int, h long, last long"))
    names = docs.columns
    place = names.index(text_col)
    id_place = names.index(id_col)
    packed = docs.select(block.alias("block"), F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
                         .alias("row"),
                         F.transform(_line_keys(text_col),
                                     lambda k: F.when(F.length(k) >= min_length, _hash(k)).otherwise(0)).alias("lines"))
    schema = packed.select("row").schema.add("n_lines", "long").add("n_dropped", "long")

    def cut(rows: pa.Table, common: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        found, last = common["h"].to_numpy(), common["last"].to_numpy()
        order = np.argsort(found)
        found, last = found[order], last[order]
        columns = pa.table(pa.RecordBatch.from_struct_array(_one(rows["row"])))
        lists = _one(rows["lines"])
        n_lines = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(rows)), n_lines)
        ids = columns.column(id_place).fill_null(-1).to_numpy().astype(np.int64)
        gone = np.zeros(len(flat), bool)
        if len(found):
            at = np.minimum(np.searchsorted(found, flat), len(found) - 1)
            gone = (found[at] == flat) & (flat != 0) & (last[at] != ids[owner])
        n_dropped = np.bincount(owner[gone], minlength=len(rows)).astype(np.int64)
        texts = columns.column(place).fill_null("").to_pylist()
        starts = np.concatenate([[0], np.cumsum(n_lines)])
        for i in np.flatnonzero(n_dropped):
            mask = gone[starts[i]:starts[i + 1]]
            texts[i] = "\n".join(line for line, out in zip(texts[i].split("\n"), mask) if not out)
        columns = columns.set_column(place, f"c{place}", pa.array(texts, columns.schema.field(place).type))
        return pa.table({"row": _one(columns.to_struct_array()), "n_lines": n_lines, "n_dropped": n_dropped})

    out = packed.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(cut, schema)
    return out.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(names)], "n_lines", "n_dropped")


def _one(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its lines, the lines removed, and a digest of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = drop_common_lines(docs)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
