"""How far the sources of a language differ in their words.

Every Arrow batch is lower-cased, split into terms and counted column-wise, so that only counts per
language, source and term leave a task.  Terms in at least ``min_docs`` documents of their language
are kept.  A group's share of a term is ``1 + floor(10^9 (count + 5) / (N + 5 V))`` with its ``N``
occurrences of the ``V`` kept terms, in whole numbers throughout.  The kept terms are dealt into
shards; each shard is one matrix of sources and terms, and adds its part to the distance between
every two sources.

* Null text, language or source reads as ''; a group without terms still has distances.
* A language without kept terms has distances of 0.  Repeated rows count as documents of their own.
* Texts of any length are read whole, in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.blocks import read_table
from marketpulse.llm.words import lower_letters, text_slices
from marketpulse.operators.ranking import top_n
from marketpulse.session import staged

#: Whatever is neither an ASCII letter nor beyond ASCII ends a term.
NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SMOOTHING = 5
SCALE = 1_000_000_000
#: Cells of sources and terms that one shard's matrix may have.
SHARD_CELLS = 1 << 22
#: Counted terms a task holds before it passes them on.
HELD_TERMS = 1 << 20


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """``lang, source, term, n, docs`` of a batch of ``lang, source, text``."""
    texts = lower_letters(batch.column(2))
    terms = pc.split_pattern_regex(texts, NO_TERM)
    rows, flat = pc.list_parent_indices(terms), pc.list_flatten(terms)
    full = pc.not_equal(pc.binary_length(flat), 0)
    coded = flat.filter(full).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    per_doc = pa.table({"row": rows.filter(full), "code": coded.indices}).group_by(["row", "code"], use_threads=False)
    per_doc = per_doc.aggregate([([], "count_all")])
    groups = pa.table({"lang": batch.column(0), "source": batch.column(1)}).take(per_doc["row"])
    counts = groups.append_column("code", per_doc["code"]).append_column("n", per_doc["count_all"])
    counts = counts.group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    term = coded.dictionary.cast(pa.string()).take(counts["code"].combine_chunks())
    return pa.table([counts["lang"], counts["source"], term, counts["n_sum"], counts["count_all"]], COUNTS)


COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _merged(parts: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(parts).group_by(["lang", "source", "term"], use_threads=False).aggregate(
        [("n", "sum"), ("docs", "sum")])
    return merged.rename_columns(["lang", "source", "term", "n", "docs"]).cast(COUNTS)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in text_slices(batches, 2):
        held.append(_count_terms(batch))
        if sum(map(len, held)) > HELD_TERMS:
            held = [_merged(held)]
            if len(held[0]) > HELD_TERMS // 2:
                yield from held.pop().to_batches(1 << 16)
    if held:
        yield from _merged(held).to_batches(1 << 16)


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of its group, scaled to whole numbers; decimals keep the products exact."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (count + F.lit(SMOOTHING)).cast("decimal(19,0)")
    below = (total + F.lit(SMOOTHING) * terms).cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", above, below)


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                min_docs: int = 30) -> DataFrame:
    """``lang, source, term, n`` of every term in at least ``min_docs`` documents of its language."""
    blank = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))]
    parts = docs.select(*blank).mapInArrow(_partial_counts, "lang string, source string, term string, n bigint, docs bigint")
    counts = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    spread = counts.withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term")))
    return spread.where(F.col("docs") >= min_docs).select("lang", "source", "term", "n")


def _distances(key: tuple, table: pa.Table) -> pa.Table:
    """What one shard of a language adds to the distance of every two sources.

    Rows without a term hold each source's share of the terms that it lacks.
    """
    absent = table.filter(pc.is_null(table["term"])).sort_by("source")
    sources = absent["source"].combine_chunks()
    found = table.filter(pc.is_valid(table["term"]))
    terms = found["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(absent["p"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    place = pc.index_in(found["source"].combine_chunks(), sources).to_numpy(zero_copy_only=False)
    shares[place, terms.indices.to_numpy(zero_copy_only=False)] = found["p"].to_numpy()
    left, right, value = [], [], []
    for i in range(len(sources) - 1):
        left.append(np.full(len(sources) - i - 1, i))
        right.append(np.arange(i + 1, len(sources)))
        value.append(np.abs(shares[i + 1:] - shares[i]).sum(axis=1))
    if not left:
        left = right = value = [np.zeros(0, np.int64)]
    lang = pa.array([key[0].as_py()] * sum(map(len, left)), pa.string())
    return pa.table({"lang": lang, "a": sources.take(pa.array(np.concatenate(left))), "b": sources.take(pa.array(np.concatenate(right))),
                     "value": pa.array(np.concatenate(value), pa.int64())})


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_docs: int = 30, terms_shown: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair``: the summed difference of shares to each other source.  Part ``term``: the
    ``terms_shown`` terms whose share exceeds the language's by most.
    """
    kept = staged(term_counts(docs, lang, source, text, min_docs), "term-counts")
    pairs = docs.select(F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source"))
    vocabulary = kept.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"))
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = staged(pairs.distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .na.fill(0, ["total", "terms", "total_lang"]), "source-groups")

    cells = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms")).alias("n")).agg(F.max("n")).first()[0] or 0
    shards = 1 + cells // SHARD_CELLS
    own = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    shard = F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int")
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "source",
                           F.lit(None).cast("string").alias("term"),
                           F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(F.lit(0)).alias("p"))
    matrix = own.select("lang", shard.alias("shard"), "source", "term", "p").unionByName(absent)
    parts = matrix.groupBy("lang", "shard").applyInArrow(_distances, "lang string, a string, b string, value bigint")
    distance = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = distance.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                     F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("x"), "value")
    order = [F.col("value").desc(), F.col("item").asc()]
    pair_rows = both.select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    usual = vocabulary.join(groups.select("lang", "terms", "total_lang").distinct(), "lang").select(
        "lang", "term", share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"))
    above = own.join(usual, ["lang", "term"]).where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return pair_rows.unionByName(top_n(above, ["lang", "source"], order, terms_shown))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of the sources of ``documents`` within each language."""
    return source_divergence(read_table(spark, sf_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
w AS (SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
v AS (SELECT lang, term, count(*)::HUGEINT AS n FROM w GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
c AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM w SEMI JOIN v USING (lang, term) GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
t AS (SELECT g.lang, g.source, v.term, coalesce(c.n, 0) AS n, sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total,
             count(*) OVER (PARTITION BY g.lang, g.source) AS terms
      FROM g JOIN v USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)) // (total + 5 * terms) AS p FROM t),
q AS (SELECT lang, term, 1 + (1000000000 * (n + 5)) // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang)) AS q FROM v),
r AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
             FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) s
    ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q),
k AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM r)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank FROM k WHERE part = 'pair' OR rank <= 50
"""
