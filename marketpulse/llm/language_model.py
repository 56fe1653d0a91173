"""A maximum-entropy language model with classes, and the unigram model it must beat.

The most frequent words are classes of their own; the others are classed by a hash of
their last letters.  A softmax over classes uses the classes of the two words before: each
alone (the farther one skips a word) and both together.  From there a word is found by binary
decisions: first which class, half by half, then which part of the class.  Every decision is a
maximum-entropy model of its own, with hashed features of the actual words before: the last one, and
the last two.  It starts from what the softmax or the word counts say.  The few words that no
decision parts follow smoothed counts.  Corpus statistics come from all training texts, and
gradients are summed over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.arrays import SLICE_SCHEMA, in_slices, summed
from marketpulse.llm.blocks import block_count, read_table, saved
from marketpulse.llm.words import hash_strings, mix, split_words, text_slices

CLASSES = 64
TOP_WORDS = 40
PAIR_FEATURES = 1024
SMOOTHING = 0.1
STEPS = 15
BLOCK_BYTES = 8 << 20
LEARNT_BYTES = 1 << 20
#: Halvings that part the classes, and the words that a last part of a class holds on average.
CLASS_LEVELS = 6
PART_WORDS = 8
MOST_LEVELS = 12
#: The table of weights has about one for every 32 training tokens, up to a size that still reaches every task.
TOKENS_PER_WEIGHT = 32
LEAST_BITS, MOST_BITS = 16, 21
ROUNDS = 1
#: Weights are drawn to 0 as by this much evidence.
PRIOR = 2.0
#: No decision is surer than this log odds, so that products of all of a word's chances stay above 0.
MOST_ODDS = 30.0
#: Counts of this many frequent words reach every task; those of others are looked up.
KNOWN_WORDS = 1 << 17
#: Hash and class of the token that ends a text; it also stands before the first word.
END = -1
END_CLASS = 0


def tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of distinct tokens, the tokens of all texts as indexes into them, and where texts begin."""
    words = split_words(text)
    n = len(words.counts)
    hashes = np.append(words.hashes().view(np.int64), END)
    rest = CLASSES - TOP_WORDS - 1
    ends = hash_strings(pc.binary_slice(words.distinct.cast(pa.large_binary()), -2)) % np.uint64(rest)
    classes = np.append(ends.astype(np.int64) + TOP_WORDS + 1, END_CLASS)
    return hashes, classes, np.insert(words.codes, words.starts[1:], len(hashes) - 1), words.starts + np.arange(n + 1)


def vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Hash h, ending class c and count n of every distinct token of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            hashes, classes, codes, _ = tokens(batch.column(0))
            times = np.bincount(codes, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(classes), pa.array(times)], ["h", "c", "n"])

    parts = docs.select(text_col).mapInArrow(count, "h long, c long, n long").where("n > 0")
    return parts.groupBy("h").agg(F.min("c").alias("c"), F.sum("n").alias("n"))


@dataclass
class ClassModel:
    top: np.ndarray  # sorted hashes of the words that are classes of their own
    near: np.ndarray
    skip: np.ndarray
    pair: np.ndarray
    part_tokens: np.ndarray  # of each class, by the first bits of the words' hashes
    part_words: np.ndarray
    grams: np.ndarray = field(default_factory=lambda: np.zeros(1 << LEAST_BITS, np.float32))

    def class_of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.top):
            return endings
        at = np.minimum(np.searchsorted(self.top, hashes), len(self.top) - 1)
        return np.where(self.top[at] == hashes, at + 1, endings)

    def log_classes(self, contexts: np.ndarray) -> np.ndarray:
        """Natural log probability of every class after contexts (one before * CLASSES + two before)."""
        x = self.near[contexts // CLASSES] + self.skip[contexts % CLASSES] + self.pair[pair_feature(contexts)]
        x = x - x.max(1, keepdims=True)
        return x - np.log(np.exp(x).sum(1, keepdims=True))

    @property
    def levels(self) -> int:
        """Halvings of a class."""
        return self.part_tokens.shape[1].bit_length() - 1

    def odds(self) -> tuple[np.ndarray, np.ndarray]:
        """Log odds that every decision starts from: among classes by context, and within each class."""
        among = halvings(np.exp(self.log_classes(np.arange(CLASSES ** 2))))
        return among, halvings(self.part_tokens + SMOOTHING * (self.part_words + 1))

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> np.uint64(63 - self.levels) >> np.uint64(1)).astype(np.int64)

    def decisions(self, odds: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, classes: np.ndarray, codes: np.ndarray,
                  starts: np.ndarray) -> Iterator[tuple[np.ndarray | slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each level: the tokens that come to it, their way (0 or 1), their log odds of 1, and the weights of both features.

        ``classes`` are those of the distinct words, ``codes`` the tokens and ``starts`` where texts begin.
        """
        among, within = odds
        contexts = contexts_of(classes[codes], starts)
        one, two = before(hashes, codes, starts)
        wide = np.flatnonzero((classes > TOP_WORDS)[codes])
        path = self.part_of(hashes)
        for level in range(CLASS_LEVELS + self.levels):
            if level == CLASS_LEVELS:
                one, two, codes = one[wide], two[wide], codes[wide]
            if level < CLASS_LEVELS:
                at, node = slice(None), (1 << level) | (classes >> CLASS_LEVELS - level)
                way, name = classes >> CLASS_LEVELS - 1 - level & 1, node
                start = among.ravel().take(contexts * CLASSES + node[codes])
            else:
                down = level - CLASS_LEVELS
                at, node = wide, (1 << down) | (path >> self.levels - down)
                way, name = path >> self.levels - 1 - down & 1, (node << CLASS_LEVELS | classes) + CLASSES
                start = within[classes, node].take(codes)
            salt = (name * 0x9E3779B1 & 0xFFFFFFFF).astype(np.uint32).take(codes)
            shift = np.uint32(33 - len(self.grams).bit_length())
            near, far = (((x ^ salt) * np.uint32(0x85EBCA6B) >> shift).astype(np.int64) for x in (one, two))
            yield at, way.astype(np.float32).take(codes), start + self.grams.take(near) + self.grams.take(far), near, far


def halvings(mass: np.ndarray) -> np.ndarray:
    """Log odds of the upper half at every node of a binary tree (children of k: 2 k and 2 k + 1) over the columns of ``mass``."""
    n = mass.shape[1]
    tree = np.concatenate([np.zeros_like(mass), np.maximum(mass, 1e-30)], axis=1)
    odds = np.zeros((len(mass), n), np.float32)
    for k in range(n - 1, 0, -1):
        tree[:, k] = tree[:, 2 * k] + tree[:, 2 * k + 1]
        odds[:, k] = np.log(tree[:, 2 * k + 1] / tree[:, 2 * k])
    return odds


def before(hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word before each token and of the two words before it; ``END`` stands before a text."""
    words = mix(hashes.view(np.uint64))
    begin, border = starts[:-1], mix(np.array([END]).view(np.uint64))[0]
    one = np.roll(words[codes], 1)
    one[begin] = border
    two = np.roll(one, 1)
    two[begin] = border
    return (one >> np.uint64(32)).astype(np.uint32), (mix(one + two * np.uint64(3)) >> np.uint64(32)).astype(np.uint32)


def pair_feature(contexts: np.ndarray) -> np.ndarray:
    return (contexts * 2654435761 >> 7) % PAIR_FEATURES


def contexts_of(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Context of each token from the classes before it in the same text."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    begin = starts[:-1]
    one[begin] = END_CLASS
    two[begin] = END_CLASS
    second = begin[np.diff(starts) > 1] + 1
    two[second] = END_CLASS
    return one * CLASSES + two


def train(docs: DataFrame, words: DataFrame, text_col: str = "text", steps: int = STEPS, rounds: int = ROUNDS) -> ClassModel:
    """Fit on ``docs`` and their saved ``vocabulary``: the softmax over classes in ``steps``, then the word features in ``rounds``."""
    top = [r["h"] for r in words.where(F.col("h") != END).orderBy(F.desc("n"), "h").limit(TOP_WORDS).collect()]
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    levels = min(max(n_words // (PART_WORDS * (CLASSES - TOP_WORDS)), 1).bit_length() - 1, MOST_LEVELS)
    zeros, parts = np.zeros((CLASSES, CLASSES)), np.zeros((CLASSES, 1 << levels))
    bits = min(max((n_tokens // TOKENS_PER_WEIGHT).bit_length(), LEAST_BITS), MOST_BITS)
    model = ClassModel(np.array(sorted(top), np.int64), zeros, zeros.copy(), np.zeros((PAIR_FEATURES, CLASSES)), parts, parts.copy(),
                       np.zeros(1 << bits, np.float32))
    part = F.shiftrightunsigned(F.shiftrightunsigned("h", 63 - levels), 1)
    for r in words.where(~F.col("h").isin(top)).groupBy("c", part.alias("p")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        model.part_tokens[r["c"], r["p"]], model.part_words[r["c"], r["p"]] = r["n"], r["v"]
    learn_classes(model, docs, text_col, steps)
    for _ in range(rounds):
        learn_grams(model, docs, text_col)
    return model


def learn_grams(model: ClassModel, docs: DataFrame, text_col: str) -> None:
    """One Newton step for the weights of all word features, over all texts; each weight takes its own curvature."""
    shared, size = docs.sparkSession.sparkContext.broadcast((model, model.odds())), len(model.grams)

    def slope(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, odds), total = shared.value, np.zeros((2, size), np.float32)
        for batch in text_slices(batches, 0, LEARNT_BYTES):
            hashes, endings, codes, starts = tokens(batch.column(0))
            for _, way, odd, *weights in model.decisions(odds, hashes, model.class_of(hashes, endings), codes, starts):
                chance = 1 / (1 + np.exp(-np.clip(odd, -MOST_ODDS, MOST_ODDS)))
                miss, bend = way - chance, chance * (1 - chance)
                for at in weights:
                    np.add.at(total[0], at, miss)
                    np.add.at(total[1], at, bend)
        yield from in_slices(total, 64)

    miss, bend = summed(docs.select(text_col).mapInArrow(slope, SLICE_SCHEMA), np.float32, (2, size))
    # Two features meet in every decision, so each makes up for half of the miss.
    model.grams = model.grams + (miss - PRIOR * model.grams) / (2 * bend + PRIOR)
    shared.unpersist()


def learn_classes(model: ClassModel, docs: DataFrame, text_col: str, steps: int) -> None:
    """Fit the softmax over classes to the classes of the two words before."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in text_slices(batches, 0):
            hashes, endings, codes, starts = tokens(batch.column(0))
            classes = model.class_of(hashes, endings)[codes]
            total += np.bincount(contexts_of(classes, starts) * CLASSES + classes, minlength=CLASSES ** 3)
        yield from in_slices(total, CLASSES)

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in rows["data"])
        return pa.table({"near": pa.array([rows["slice"][0].as_py()], pa.int32()), "data": [total.tobytes()]})

    counted = docs.select(text_col).mapInArrow(count, SLICE_SCHEMA)
    # Slice k holds the counts after class k: (class two before) x (class).
    seen = saved(counted.groupBy("slice", "salt").applyInArrow(
        lambda rows: add(rows).append_column("salt", rows["salt"].slice(0, 1)), "near int, data binary, salt int")
        .select(F.col("near").alias("slice"), "data").groupBy("slice").applyInArrow(add, "near int, data binary"))
    # Start from what the last word alone says.
    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CLASSES), np.float64)
        for batch in batches:
            for near, data in zip(*(c.to_pylist() for c in batch.columns)):
                total[near] += np.frombuffer(data, np.int64).reshape(CLASSES, CLASSES).sum(0)
        yield from in_slices(total, 1)

    after = summed(seen.mapInArrow(margins, SLICE_SCHEMA), np.float64, (CLASSES, CLASSES))
    overall = (after.sum(0) + 0.5) / (after.sum() + 0.5 * CLASSES)
    model.near = np.log((after + 5 * overall) / (after.sum(1, keepdims=True) + 5))
    n_tokens = max(after.sum(), 1.0)
    shape = (2 * CLASSES + PAIR_FEATURES, CLASSES)
    first, second = np.zeros(shape), np.zeros(shape)
    for step in range(1, steps + 1):

        def slope(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, np.float64)
            for batch in batches:
                for near, data in zip(*(c.to_pylist() for c in batch.columns)):
                    times = np.frombuffer(data, np.int64).reshape(CLASSES, CLASSES)
                    contexts = near * CLASSES + np.arange(CLASSES)
                    miss = np.exp(model.log_classes(contexts)) * times.sum(1, keepdims=True) - times
                    total[near] += miss.sum(0)
                    total[CLASSES:2 * CLASSES] += miss
                    np.add.at(total, 2 * CLASSES + pair_feature(contexts), miss)
            yield from in_slices(total, 1)

        gradient = summed(seen.coalesce(8).mapInArrow(slope, SLICE_SCHEMA), np.float64, shape) / n_tokens
        weights = np.vstack([model.near, model.skip, model.pair])
        gradient += 1e-7 * weights
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        weights = weights - 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
        model.near, model.skip, model.pair = np.split(weights, [CLASSES, 2 * CLASSES])


def counts_of(hashes: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each hash in the sorted ``known``, or 0."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, counts[at], 0)


def score_texts(docs: DataFrame, words: DataFrame, model: ClassModel, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score (log10) of every row; a null text is only its end.

    Documents are scored in blocks; a block fetches the counts of its rarer tokens.
    """
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = words.select("h", "n").orderBy(F.desc("n"), "h").limit(KNOWN_WORDS).toArrow().sort_by("h")
    often = np.stack([often["h"].to_numpy(), often["n"].to_numpy()])
    shared = docs.sparkSession.sparkContext.broadcast((model, model.odds(), often))
    blocks = block_count(docs, text_col, BLOCK_BYTES)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(blocks)).cast("int").alias("block"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            hashes, _, codes, starts = tokens(batch.column(1))
            rare = (counts_of(hashes, *shared.value[2]) == 0)[codes]
            block, codes = np.repeat(batch.column(0).to_numpy(), np.diff(starts)).astype(np.int64)[rare], codes[rare]
            pairs = np.unique(block * len(hashes) + codes)
            yield pa.RecordBatch.from_arrays([pa.array((pairs // len(hashes)).astype(np.int32)), pa.array(hashes[pairs % len(hashes)])],
                                             ["block", "h"])

    asked = rows.select("block", "text").mapInArrow(probe, "block int, h long").distinct()
    known = asked.join(words.select("h", "n"), "h").select("block", "h", "n")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("h")
        h, n = known["h"].to_numpy(), known["n"].to_numpy()
        model, odds, often = shared.value
        out = []
        for batch in text_slices(texts.select(["doc_id", "text"]).to_batches(), 1, LEARNT_BYTES):
            hashes, endings, codes, starts = tokens(batch.column(1))
            times = np.maximum(counts_of(hashes, *often), counts_of(hashes, h, n)).astype(np.float64)
            base = np.log10((times + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
            classes, part = model.class_of(hashes, endings), model.part_of(hashes)
            full = np.where(classes <= TOP_WORDS, 0.0, np.log10((times + SMOOTHING) / (
                model.part_tokens[classes, part] + SMOOTHING * (model.part_words[classes, part] + 1))))[codes]
            chance = np.ones(len(codes))
            for at, way, odd, *_ in model.decisions(odds, hashes, classes, codes, starts):
                chance[at] /= 1 + np.exp((1 - 2 * way) * np.clip(odd, -MOST_ODDS, MOST_ODDS))
            full += np.log10(chance)
            begin = starts[:-1]
            out.append(pa.table({
                "doc_id": batch.column(0), "n_tokens": np.diff(starts),
                "n_known": np.add.reduceat((times > 0)[codes].astype(np.int64), begin),
                "train_tokens": np.full(len(begin), total, np.int64),
                "base_score": np.add.reduceat(base[codes], begin), "score": np.add.reduceat(full, begin)}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], t) for c, t in (
            ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
            ("base_score", pa.float64()), ("score", pa.float64()))})

    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def is_held_out(id_col: str = "doc_id") -> Column:
    """A tenth of the ids, fixed by a checksum; null ids are in training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and model score of every document of ``documents``; a tenth of them is not learnt from."""
    docs = read_table(spark, data_dir, "documents")
    learnt = docs.where(~is_held_out())
    words = saved(vocabulary(learnt))
    scored = score_texts(docs, words, train(learnt, words))
    return scored.select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
