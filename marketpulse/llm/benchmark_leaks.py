"""Benchmark questions in training documents, also with other numbers, names and units.

Words become a template: numbers, units after numbers and names turn into typed
placeholders.  Windows of template words are joined by hash, and neighbouring matches
form a passage.  A passage counts if its slots are mostly consistent: where the question
repeats a value, the document repeats its own.  Enough windows with the question's own
words and values count in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.blocks import WHITESPACE, read_table, row_key, saved, without

WINDOW = 8
#: A benchmark with at most this many windows (16 bytes each) is sent to every executor; a larger one is joined by shuffle.
BROADCAST_WINDOWS = 2_000_000
UNITS = ["mm", "cm", "m", "km", "g", "kg", "mg", "t", "ml", "l", "s", "min", "h", "hours", "minutes", "seconds", "days",
         "weeks", "months", "years", "miles", "feet", "inches", "meters", "metres", "liters", "litres", "pounds", "ounces",
         "dollars", "euros", "cents", "percent", "%", "$", "€"]
PLACEHOLDERS = ["<number>", "<unit>", "<name>"]
_MARKS = ".,;:!?()[]{}\"'"
#: What may stand before the first digit of a number.
_SIGNS = "$€£¥-−+([{\"'"


def split_text(text: Column) -> Column:
    """Words between white space, with their punctuation."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE))
    return F.split(trimmed, r"[\x20\x09-\x0D]+", -1)


def _is_number(word: Column) -> Column:
    first = F.ltrim(word, F.lit(_SIGNS))
    # Most words begin with a-z and need no trimming.
    return ~((word >= "a") & (word < "{")) & (first >= "0") & (first < ":")


def template(words: str) -> Column:
    """Template words of the array column ``words``: lower case without punctuation, or a placeholder."""

    def typed(word: Column, i: Column) -> Column:
        before = F.get(words, i - 1)
        bare = F.lower(F.btrim(word, F.lit(_MARKS)))
        name = (word >= "A") & (word < "[") & ~F.coalesce(F.substring(before, -1, 1).isin(".", "!", "?", ":"), F.lit(True))
        return (F.when(_is_number(word), PLACEHOLDERS[0]).when(name, PLACEHOLDERS[2])
                .when(_is_number(before) & bare.isin(UNITS), PLACEHOLDERS[1]).otherwise(bare))

    return F.transform(words, typed)


def _windows(rows: DataFrame, *kept: str) -> DataFrame:
    """``kept``, position ``at`` and hash ``h`` of every window over the text column ``text``."""
    words = rows.select(*kept, F.inline(F.array(F.struct(split_text(F.col("text")).alias("words")))))
    hashed = words.select(*kept, F.inline(F.array(F.struct(F.transform(template("words"), lambda w: F.xxhash64(w)).alias("t")))))
    places = F.sequence(F.lit(1), F.size("t") - WINDOW + 1)
    return (hashed.where(F.size("t") >= WINDOW)
            .select(*kept, F.posexplode(F.transform(places, lambda i: F.xxhash64(F.slice("t", i, WINDOW)))).alias("at", "h")))


def _equal_windows(words: str) -> Column:
    """How many windows have the same words ``a`` and ``b`` throughout, apart from case."""

    def step(state: Column, x: Column) -> Column:
        run = F.when(F.lower(x["a"]) == F.lower(x["b"]), state["run"] + 1).otherwise(0)
        return F.struct(run.alias("run"), (state["n"] + (run >= WINDOW).cast("int")).alias("n"))

    return F.aggregate(words, F.struct(F.lit(0).alias("run"), F.lit(0).alias("n")), step, lambda state: state["n"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_windows: int = 5) -> DataFrame:
    """Passages of ``docs`` that repeat a benchmark item: doc_id, item_id, first_word, n_words, n_windows, verbatim.

    A passage has at least ``min_windows`` windows of eight template words in common
    with the item, or all that the item has.  Of the values that the item repeats, at least half must be
    repeated in the passage too, unless as many windows hold the item's own words and values.
    ``verbatim`` tells whether all slots hold the item's own values.  Items under eight words are not searched for; null and shorter texts leak nothing.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    wanted = saved(_windows(items, "item_id").select("h", "item_id", F.col("at").alias("item_at")))
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    sizes = items.select("item_id", split_text(F.col("text")).alias("item_words"))
    passages = (_windows(docs, "doc_id").join(wanted, "h")
                .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
                .agg(F.count_distinct("item_at").alias("n_windows"), F.min("at").alias("first"), F.max("at").alias("last")))
    passages = saved(passages.join(sizes, "item_id")
                     .withColumn("enough", F.least(F.lit(min_windows), F.size("item_words") - WINDOW + 1))
                     .where("n_windows >= enough"))
    length = F.col("last") - F.col("first") + WINDOW
    found = passages.join(docs, "doc_id").select(
        "doc_id", "item_id", "n_windows", "enough", "first", length.alias("n_words"),
        F.slice(split_text(F.col("text")), F.col("first") + 1, length).alias("here"),
        F.slice("item_words", F.col("first") - F.col("shift") + 1, length).alias("there"))
    words = F.transform(F.arrays_zip(template("there").alias("kind"), F.col("there").alias("a"), F.col("here").alias("b")),
                        lambda x: F.struct(x["kind"].alias("kind"), F.btrim(x["a"], F.lit(_MARKS)).alias("a"),
                                           F.btrim(x["b"], F.lit(_MARKS)).alias("b")))
    found = found.select("doc_id", "item_id", F.col("first").alias("first_word"), "n_words", "n_windows", "enough",
                         F.inline(F.array(F.struct(words.alias("words")))))
    slots = F.transform(F.filter("words", lambda x: x["kind"].isin(PLACEHOLDERS)), lambda x: F.struct(x["a"].alias("a"), x["b"].alias("b")))
    found = found.select("doc_id", "item_id", "first_word", "n_words", "n_windows", "enough", _equal_windows("words").alias("equal"),
                         F.size(slots).alias("n_slots"), F.array_distinct(slots).alias("values"))
    repeats = F.col("n_slots") - F.size(F.array_distinct(F.col("values.a")))
    consistent = 2 * (F.col("n_slots") - F.size("values")) >= repeats
    return found.where(consistent | (F.col("equal") >= F.col("enough"))).select(
        "doc_id", "item_id", "first_word", "n_words", "n_windows", F.forall("values", lambda x: x["a"] == x["b"]).alias("verbatim"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that repeat a benchmark item."""
    keyed = docs.select(row_key(id_col, text_col).alias("doc_id"), F.col(text_col).alias("text"))
    return without(docs, find_leaks(keyed, benchmark).select("doc_id"), id_col, text_col)


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of ``documents`` that repeats an item of ``benchmark``."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
