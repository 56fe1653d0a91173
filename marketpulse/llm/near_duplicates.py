"""Near-duplicate documents by a chosen-path set similarity join.

Equal shingle sets are merged first.  Every independent tree then branches the
distinct sets by selected minwise shingles: sets that agree share a node, and nodes
with many sets branch again.  Small nodes are compared exhaustively on short
sketches, and every link is confirmed on the full sets.  Sets that still crowd a node at
the last level, as those of one template do, branch once more on their rarest shingles.  Two sets of similarity s
meet in the first level of a tree with probability s, so at 0.8 eight trees miss
about three pairs in a million there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.arrays import SLICE_SCHEMA, in_slices, summed
from marketpulse.llm.bit_filter import Filter
from marketpulse.llm.blocks import read_table, saved
from marketpulse.llm.links import components
from marketpulse.llm.words import mix, split_words, text_slices

TREES = 8
LEVELS = 3
NODE_SETS = 64
#: Nodes by rare shingles that a set of a crowded node enters, and the bits of the table that counts shingles for them.
RARE_BRANCHES = 32
COUNT_BITS = 20
SKETCH = 128
#: Sketches of pairs at the limit fall this far below it about once in 3,000 pairs.
_SLACK = 0.12
_SEEDS = np.random.Generator(np.random.PCG64(99)).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)


def shingle_sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and where each text's begin."""
    words = split_words(text)
    hashes = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    counts, starts = words.counts, words.starts[:-1]
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + starts[owner]
    ends = starts + counts
    total = np.zeros(len(owner), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            inside = at + k < ends[owner]
            word = np.where(inside, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(k + 1)) if len(hashes) else total
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + word)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    first = np.ones(len(total), bool)
    first[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    found = np.bincount(owner[first], minlength=len(counts))
    return total[first], np.concatenate([[0], np.cumsum(found)]).astype(np.int64)


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            hashes, starts = shingle_sets(batch.column(1), size)
            n = np.diff(starts)
            full = np.flatnonzero(n)
            minima = np.zeros((len(n), SKETCH), np.uint64)
            keys = np.zeros((len(n), 2), np.uint64)
            if len(full):
                with np.errstate(over="ignore"):
                    for k, seed in enumerate(_SEEDS):
                        x = (hashes ^ seed) * seed
                        minima[full, k] = np.minimum.reduceat((x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB), starts[full])
                    keys[full, 0] = np.add.reduceat(hashes, starts[full])
                    keys[full, 1] = np.add.reduceat(mix(hashes), starts[full])
            paths = np.zeros((len(n), TREES, LEVELS), np.uint64)
            with np.errstate(over="ignore"):
                for tree in range(TREES):
                    node = np.full(len(n), tree + 1, np.uint64)
                    for level in range(LEVELS):
                        node = mix(node * np.uint64(31) + minima[:, tree * LEVELS + level])
                        paths[:, tree, level] = node
            sketch = (mix(minima) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)),
                 pa.array([s.tobytes() for s in sketch], pa.binary()),
                 pa.array(paths.view(np.int64).reshape(len(n), -1).tolist(), pa.list_(pa.int64()))],
                ["id", "row", "n", "k1", "k2", "sketch", "paths"])
    return sign


def _with_texts(ids: DataFrame, docs: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``work`` over the ``id, text`` batches of the documents in ``ids``, and of few others, without moving any text."""
    wanted = Filter(ids.select(F.xxhash64("id").alias("hash")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return work(b.select(["id", "text"]).filter(pa.array(wanted.has(b.column(2).to_numpy().view(np.uint64)))) for b in batches)

    return docs.select("id", "text", F.xxhash64("id").alias("hash")).mapInArrow(run, schema)


def _dealt(rows: DataFrame) -> DataFrame:
    """``node, part, id`` of nodes with several sets; crowded ones are dealt into parts that all hold the first set."""
    sizes = rows.groupBy("node").agg(F.count("*").alias("sets"), F.min("id").alias("head")).where("sets > 1")
    sizes = saved(sizes.withColumn("parts", F.when(F.col("sets") > NODE_SETS, F.ceil(2 * F.col("sets") / NODE_SETS)).otherwise(1).cast("int")))
    dealt = rows.join(sizes.select("node", "parts"), "node").select(
        "node", F.pmod(F.xxhash64("id", "node"), "parts").cast("int").alias("part"), "id")
    heads = sizes.where("parts > 1").select("node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("head").alias("id"))
    return dealt.union(heads).distinct()


def _rare_nodes(crowded: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Nodes by rare shingles, for the sets of ``crowded`` (id).

    With its shingles ordered from the rarest on, a set shares one of its first
    ``n - percent * n + 1`` with every set that is alike.  Texts that follow one template agree in
    nearly all branches, but hardly in these.  Each set enters the nodes of the RARE_BRANCHES of
    them that come first in a random order, or of all if it has no more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in text_slices(batches, 1):
            hashes, _ = shingle_sets(batch.column(1), size)
            np.add.at(total, (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        yield from in_slices(total, 16)

    counts = docs.sparkSession.sparkContext.broadcast(summed(_with_texts(crowded, docs, count, SLICE_SCHEMA), np.int64, (1 << COUNT_BITS,)))

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            hashes, starts = shingle_sets(batch.column(1), size)
            often = counts.value[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
            ids, nodes = [], []
            for id_, first, end in zip(batch.column(0).to_pylist(), starts, starts[1:]):
                n = end - first
                order = np.lexsort((hashes[first:end], often[first:end]))[:n + 1 + -percent * n // 100]
                shared = hashes[first:end][order][often[first:end][order] > 1]
                nodes.append(np.sort(mix(shared ^ _SEEDS[0]))[:RARE_BRANCHES])
                ids += [id_] * len(nodes[-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes).view(np.int64)), pa.array(ids, pa.int64())], ["node", "id"])

    return _with_texts(crowded, docs, branch, "node long, id long").join(crowded, "id", "left_semi").select("node", "id")


def _nodes(sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node, part, id``: the nodes of at most NODE_SETS + 1 sets that hold more than one."""
    trees = F.array(*[F.struct(*[F.get("paths", F.lit(t * LEVELS + k)).alias(f"p{k}") for k in range(LEVELS)]) for t in range(TREES)])
    open_sets, found = sets.select("id", F.inline(trees)), []
    for level in range(LEVELS):
        node = F.col(f"p{level}").alias("node")
        sizes = saved(open_sets.groupBy(node).count().where("count > 1"))
        shared = open_sets.join(sizes, F.col(f"p{level}") == F.col("node"))
        found.append(shared.where(F.col("count") <= NODE_SETS).select("node", F.lit(0).alias("part"), "id"))
        open_sets = saved(shared.where(F.col("count") > NODE_SETS).drop("node", "count"))
    if not open_sets.isEmpty():
        found.append(_dealt(open_sets.select(F.col(f"p{LEVELS - 1}").alias("node"), "id")))
        found.append(_dealt(_rare_nodes(open_sets.select("id").distinct(), docs, size, percent)))
    return reduce(DataFrame.union, found)


def _candidates(nodes: DataFrame, least: float, spanning: bool) -> DataFrame:
    """Pairs (a, b, alike) in the same node but not yet in one group; with ``spanning`` only as many as connect it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for members in batch.column(0).to_pylist():
                ids = [m["id"] for m in members]
                groups = np.array([m["group"] for m in members])
                sketch = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint8).reshape(len(ids), -1)
                alike = np.array([(sketch == s).mean(1) for s in sketch])
                same = groups[:, None] == groups
                if not spanning:
                    out += [(ids[i], ids[j], alike[i, j]) for i, j in zip(*np.nonzero((alike >= least) & ~same)) if i < j]
                    continue
                alike[same] = 2.0
                best, parent, waiting = alike[0].copy(), np.zeros(len(ids), int), np.ones(len(ids), bool)
                waiting[0] = False
                while waiting.any():
                    j = int(np.argmax(np.where(waiting, best, -1)))
                    waiting[j] = False
                    if least <= best[j] <= 1:
                        out.append((ids[parent[j]], ids[j], best[j]))
                    closer = alike[j] > best
                    best[closer], parent[closer] = alike[j][closer], j
            a, b, alike = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(alike, pa.float64())],
                                             ["a", "b", "alike"])

    pairs = nodes.mapInArrow(compare, "a long, b long, alike double")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "alike").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach ``percent``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            hashes, starts = shingle_sets(batch.column(1), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([hashes[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())], ["id", "found"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = _with_texts(wanted, docs, sets, "id long, found binary")
    first, second = found.select(F.col("id").alias("a"), F.col("found").alias("x")), found.select(F.col("id").alias("b"), F.col("found").alias("y"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id, the smallest id linked to it.

    Documents are linked if their sets of ``size``-word shingles (A-Z lower-cased) have
    a Jaccard similarity of at least ``percent``.  A shorter text is one shingle; texts
    without words are linked with nothing.  Ids must be integers.  Rows that share an id
    are linked through their texts only; a row with a null id and no partner has a null component.
    """
    groups = _grouped_rows(docs, id_col, text_col, size, percent)
    return groups.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id")


def _grouped_rows(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """``id, row, n, component_id`` of every row; ``row`` is a hash of its text."""
    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("row"))
    signed = saved(picked.mapInArrow(_signatures(size), "id long, row long, n long, k1 long, k2 long, sketch binary, paths array<long>"))
    distinct = saved(signed.where("n > 0 AND id IS NOT NULL").groupBy("n", "k1", "k2").agg(
        F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.first("paths").alias("paths")))
    nodes = saved(_nodes(distinct, picked, size, percent))
    least = percent / 100 - _SLACK
    links = groups = None
    for turn in ("nearest", "spanning", "all"):
        members = nodes.withColumn("group", F.col("id"))
        if groups is not None:
            members = nodes.join(groups.select(F.col("a").alias("id"), F.col("b").alias("group")), "id", "left").withColumn(
                "group", F.coalesce("group", "id"))
        # Only nodes whose sets are not yet in one group are worth comparing, and only there sketches are needed.
        apart = members.groupBy("node", "part").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
        members = saved(members.join(apart.select("node", "part"), ["node", "part"]))
        listed = members.join(distinct.select("id", "sketch"), "id").groupBy("node", "part").agg(
            F.collect_list(F.struct("id", "sketch", "group")).alias("members")).select("members")
        pairs = _candidates(listed, least, turn != "all")
        if turn == "nearest":
            ends = pairs.select("alike", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
            pairs = (ends.groupBy("p.a").agg(F.max_by("p.b", F.struct("alike", -F.col("p.b"))).alias("b"))
                     .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        found = _confirmed(saved(pairs), picked, size, percent)
        links = saved(found if links is None else links.union(found))
        groups = components(links)
    heads = distinct.join(groups.select(F.col("a").alias("id"), "b"), "id", "left").select(
        "n", "k1", "k2", F.coalesce("b", "id").alias("component_id"))
    placed = signed.select("id", "row", "n", "k1", "k2").join(heads, ["n", "k1", "k2"], "left")
    return placed.select("id", "row", "n", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows with a null id stay, and so do different texts under one id unless they are copies of others.
    """
    groups = _grouped_rows(docs, id_col, text_col, size, percent)
    gone = groups.where("id <> component_id").select(F.col("id").alias("__id"), F.col("row").alias("__row")).distinct()
    row = F.xxhash64(docs[text_col])
    kept = docs.join(gone, (docs[id_col].cast("long") == F.col("__id")) & (row == F.col("__row")), "left_anti")
    known = kept.where(F.col(id_col).isNotNull()).withColumn("__row", F.xxhash64(text_col)).dropDuplicates([id_col, "__row"])
    return known.select(docs.columns).union(kept.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of ``documents``, on four-word shingles."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), size=4)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
