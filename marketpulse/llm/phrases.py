"""Each language's strongest phrases of two to five words.

A phrase scores ``floor(1000 a n / (l r))`` at its weakest cut: ``a``, ``l`` and ``r`` are the counts
of the phrase and of the parts before and after the cut, ``n`` that of all words.  As ``r >= a``, no
phrase scores more than ``1000 n / f`` with the count ``f`` of its first word.  Phrases are therefore
grown best first: from the rarest first words on, a wave at a time, each wave from the counted
prefixes of one length to those of the next.  A language is settled, and grows no further, once
the bound of the words still to come lies below its last place.  Common words start most phrases
of a text and are seldom reached.

Words are 64-bit hashes of language and text.  The corpus is coded once, with rare words left out,
and every later pass reads the codes.  What a pass looks for reaches the tasks as a bit filter of
fixed size; a full filter only means that more is counted before the exact counts decide.

* Null text has no words, null language counts as ``und``; repeated rows count again.
* Phrases never cross documents or ``. , ; : ! ?`` and line ends.  Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.bit_filter import Filter
from marketpulse.llm.blocks import read_table
from marketpulse.llm.words import hash_strings, lower_letters, mix, text_slices
from marketpulse.operators.ranking import top_n
from marketpulse.session import setting, staged

BORDERS, BORDER, SPACE = r"[.,;:!?\x0A-\x0D]", "\x0b", r"[\x20\x09]+"
LONGEST = 5
#: First words of one wave are at most this many times as frequent as its rarest.
WAVE = 16
HELD_WORDS = 1 << 17
#: Text that is split into words at once.
SLICE_BYTES = 1 << 20
#: Text or coded text that a task exchanges with Python at once; Spark limits only the rows by default.
BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"
PHRASES = "phrase bigint, words array<bigint>, n bigint, before_low bigint, before_high bigint, after_low bigint, after_high bigint"


# ---------------------------------------------------------------------------
# Words and codes.

def _coded(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """``(codes, words, rows)`` of ``lang, text``: code 0 is a border, code i the word i - 1; every text ends with a border."""
    end, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.binary_join_element_wise(lower_letters(batch.column(1)), end, nothing)
    parts = pc.split_pattern_regex(pc.replace_substring_regex(texts, BORDERS, f" {BORDER} "), SPACE)
    rows, flat = pc.list_parent_indices(parts), pc.list_flatten(parts)
    full = pc.not_equal(pc.binary_length(flat), 0)
    coded = flat.filter(full).dictionary_encode()
    border = pc.index(coded.dictionary, pa.scalar(BORDER, coded.dictionary.type)).as_py()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    codes[codes == border + 1] = 0
    return codes, coded.dictionary, rows.filter(full).to_numpy(zero_copy_only=False)


def word_ids(langs: pa.Array, words: pa.Array) -> np.ndarray:
    """Hash of a word within its language."""
    with np.errstate(over="ignore"):
        return mix(hash_strings(words) + hash_strings(langs) * np.uint64(3)) | np.uint64(1)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in pc.unique(batch.column(0)):
        yield lang.as_py(), batch.filter(pc.equal(batch.column(0), lang))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, n`` of a task; a null word carries the number of all words."""
    names, held = ["lang", "word", "n"], []

    def merged():
        table = pa.concat_tables(held).group_by(names[:2], use_threads=False).aggregate([("n", "sum")])
        return table.rename_columns(names)

    for batch in text_slices(batches, 1, SLICE_BYTES):
        for lang, part in _by_language(batch):
            codes, words, _ = _coded(part)
            n = np.bincount(codes, minlength=len(words) + 1)[1:]
            used = n > 0
            word = pa.concat_arrays([words.filter(pa.array(used)).cast(pa.string()), pa.array([None], pa.string())])
            held.append(pa.table([pa.array([lang] * len(word)), word, pa.array(np.append(n[used], n.sum()))], names))
        if sum(map(len, held)) > HELD_WORDS:
            held = [merged()]
            if len(held[0]) > HELD_WORDS // 2:
                yield from held.pop().to_batches(1 << 16)
    if held:
        yield from merged().to_batches(1 << 16)


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = word_ids(batch.column(0), pc.fill_null(batch.column(1), ""))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids.view(np.int64))], ["lang", "word", "n", "id"])


def _encoder(frequent: Callable[[np.ndarray], np.ndarray]):
    """Arrow function: the texts of a slice and language as one row of word ids and codes, rare words as borders."""
    def run(batches):
        for batch in text_slices(batches, 1):
            for lang, part in _by_language(batch):
                codes, words, _ = _coded(part)
                ids = word_ids(pa.array([lang]).take(pa.array(np.zeros(len(words), np.int64))), words)
                kept = np.concatenate([[False], frequent(ids)])
                codes = np.where(kept[codes], np.cumsum(kept)[codes], 0).astype(np.uint32)
                codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
                yield pa.RecordBatch.from_arrays([pa.array([ids[kept[1:]].tobytes()]), pa.array([codes.tobytes()])], ["ids", "codes"])
    return run


# ---------------------------------------------------------------------------
# Phrases.

def _turn(x: np.ndarray) -> np.ndarray:
    return (x << np.uint64(7)) | (x >> np.uint64(57))


def phrase_hash(words: Column) -> Column:
    """The hash that names a phrase, from its word ids; that of one word is its id."""
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda h, w: F.shiftleft(h, 7).bitwiseOR(F.shiftrightunsigned(h, 57)).bitwiseXOR(w))


def _counter(wanted: Callable[[np.ndarray], np.ndarray], lengths: range, prefix: int, neighbours: bool):
    """Arrow function: counts of the phrases of ``lengths`` whose first ``prefix`` words (0: all) are wanted."""
    def run(batches):
        for batch in batches:
            for ids, codes in zip(batch.column(0), batch.column(1)):
                ids = np.concatenate([np.zeros(1, np.uint64), np.frombuffer(ids.as_buffer(), np.uint64)])
                words = ids[np.frombuffer(codes.as_buffer(), np.uint32)]
                words = np.concatenate([np.zeros(1, np.uint64), words, np.zeros(LONGEST, np.uint64)])
                at = np.flatnonzero(words)
                hashes = words[at]
                for length in range(1, lengths.stop):
                    if length > 1:
                        last = words[at + length - 1]
                        more = last > 0
                        at, hashes = at[more], _turn(hashes[more]) ^ last[more]
                    if length == prefix:
                        more = wanted(hashes)
                        at, hashes = at[more], hashes[more]
                    if length in lengths and len(at):
                        yield from count(words, at, hashes, length)

    def count(words, at, hashes, length):
        if not prefix:
            more = wanted(hashes)
            at, hashes = at[more], hashes[more]
        order = np.argsort(hashes, kind="stable")
        at, hashes = at[order], hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(at) else np.zeros(0, np.int64)
        if not len(first):
            return
        n = np.diff(np.append(first, len(at)))
        members = words[at[first][:, None] + np.arange(length)].view(np.int64)
        sides = [np.zeros(len(first), np.int64)] * 4
        if neighbours:
            before, after = words[at - 1].view(np.int64), words[at + length].view(np.int64)
            sides = [f.reduceat(side, first) for side in (before, after) for f in (np.minimum, np.maximum)]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * length, pa.int32()), pa.array(members.ravel()))
        table = pa.RecordBatch.from_arrays(
            [pa.array(hashes[first].view(np.int64)), lists, pa.array(n), *map(pa.array, sides)],
            ["phrase", "words", "n", "before_low", "before_high", "after_low", "after_high"])
        for start in range(0, len(table), 1 << 16):
            yield table.slice(start, 1 << 16)
    return run


def _counted(coded: DataFrame, wanted: Filter, lengths: range, prefix: int, neighbours: bool = False) -> DataFrame:
    parts = coded.mapInArrow(_counter(wanted.has, lengths, prefix, neighbours), PHRASES)
    sides = [F.min("before_low").alias("before_low"), F.max("before_high").alias("before_high"),
             F.min("after_low").alias("after_low"), F.max("after_high").alias("after_high")] if neighbours else []
    return parts.groupBy("phrase").agg(F.first("words").alias("words"), F.sum("n").alias("a"), *sides)


def _grown(coded: DataFrame, firsts: DataFrame, min_count: int) -> DataFrame | None:
    """``phrase, words, a`` of every phrase that starts with one of ``firsts`` and occurs ``min_count`` times."""
    found, prefixes = None, Filter(firsts)
    for length in range(2, LONGEST + 1):
        if prefixes.empty:
            break
        longer = _counted(coded, prefixes, range(length, length + 1), length - 1).where(F.col("a") >= min_count)
        # The filter may let through first words of another wave, which finds their phrases itself.
        longer = longer.join(firsts, F.get("words", F.lit(0)) == firsts["id"], "left_semi")
        longer = staged(longer, "phrases")
        found = longer if found is None else found.unionByName(longer)
        prefixes = Filter(longer.select("phrase"))
    return found


def _scored(coded: DataFrame, found: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases of ``found`` outside equally frequent longer ones, with their weakest cut: ``lang, words, a, l, r, n, score``."""
    parts = found.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1),
                                               lambda k: F.slice("words", k, F.size("words")))).alias("part"))
    seen = staged(_counted(coded, Filter(parts.select(phrase_hash(F.col("part")))), range(2, LONGEST + 1), 0, True), "parts")
    # All occurrences between the same two words, or after or before one: a longer phrase is as frequent.
    same = [(F.col(f"{s}_low") == F.col(f"{s}_high")) & (F.col(f"{s}_low") != 0) for s in ("before", "after")]
    alone = seen.where((F.size("words") == LONGEST) | ~(same[0] | same[1])).select("phrase")
    counts = words.select("id", "n").union(seen.select("phrase", "a"))
    cuts = found.join(alone, "phrase", "left_semi").withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("left", phrase_hash(F.slice("words", F.lit(1), F.col("k")))).withColumn(
        "right", phrase_hash(F.slice("words", F.col("k") + 1, F.size("words"))))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    cuts = cuts.join(words.select(F.col("id").alias("first"), "lang"), F.get("words", F.lit(0)) == F.col("first")).join(totals, "lang")
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "all_words", "l", "r")}
    score = F.call_function("div", whole["a"] * whole["all_words"] * F.lit(1000).cast("decimal(4,0)"), whole["l"] * whole["r"])
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", F.col("all_words").alias("n")))
    return cuts.groupBy("phrase").agg(F.first("lang").alias("lang"), F.first("words").alias("words"), F.first("a").alias("a"),
                                      weakest.alias("w")).select("lang", "words", "a", "w.l", "w.r", "w.n", "w.score")


def top_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", places: int = 2000, min_count: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the first ``places`` phrases of every language.

    Phrases occur ``min_count`` times or more and lie in no longer phrase that is as frequent.  Ties
    go by ``a`` descending, then by the phrase.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    with setting(spark, *BATCH):
        counts = texts.mapInArrow(_word_counts, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
        counts = counts.where(F.col("word").isNull() | (F.col("n") >= min_count))
        known = staged(counts.mapInArrow(_ids, "lang string, word string, n bigint, id bigint"), "words")
        words, totals = known.where("word IS NOT NULL"), known.where("word IS NULL").select("lang", F.col("n").alias("all_words"))
        frequent = Filter(words.select("id"))
        coded = staged(texts.mapInArrow(_encoder(frequent.has), "ids binary, codes binary"), "coded-texts", large_rows=True)

    schema = "lang string, words array<bigint>, a bigint, l bigint, r bigint, n bigint, score bigint"
    best, last, low = spark.createDataFrame([], schema), {}, min_count
    open_langs = {r.lang: r for r in words.groupBy("lang").agg(F.max("n").alias("most")).join(totals, "lang").collect()}
    while open_langs:
        high = low * WAVE
        firsts = words.where(F.col("lang").isin(*open_langs) & (F.col("n") >= low) & (F.col("n") < high)).select("id")
        with setting(spark, *BATCH):
            found = _grown(coded, firsts, min_count)
            if found is not None:
                scored = _scored(coded, found, words, totals)
                best = best.unionByName(staged(scored, "scored-phrases"))
            ranked = top_n(best, ["lang"], [F.col("score").desc()], places)
            last = {r.lang: r.score for r in ranked.where(F.col("rank") == places).collect()}
        open_langs = {k: r for k, r in open_langs.items()
                      if r.most >= high and (k not in last or 1000 * r.all_words // high >= last[k])}
        low = high

    # Everything that ties with a last place is still in the running until its text is known.
    bound = spark.createDataFrame(list(last.items()), "lang string, last bigint")
    running = best.join(bound, "lang", "left").where(F.col("last").isNull() | (F.col("score") >= F.col("last"))).drop("last")
    named = running.withColumn("row", F.struct("words", "a", "l", "r", "n", "score")).select(
        "lang", "row", F.posexplode("words").alias("pos", "id")).join(words.select("id", "word"), "id")
    named = named.groupBy("lang", "row").agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("w"))
    named = named.select("lang", F.array_join("w.word", " ").alias("phrase"), "row.a", "row.l", "row.r", "row.n", "row.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    return top_n(named, ["lang"], order, places).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l",
                                                        "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of ``documents``."""
    return top_phrases(read_table(spark, sf_dir, "documents"))
