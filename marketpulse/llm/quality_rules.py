"""Quality rules: plain limits, then robust outliers among documents of one language and source.

Each document gets a vector of transformed statistics.  Minimum-covariance-determinant
steps estimate the centre and spread of each language and source from its most
central three quarters; documents far out by Mahalanobis distance are rejected.
Small groups are judged by their language, and small languages by all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.blocks import WHITESPACE, read_table, row_key, saved, without

SYMBOLS = "#*$%&|<>"
WINDOW = 8
FEATURES = ["f0", "f1", "f2"]
_CENTRAL = 0.75
#: For three dimensions: 0.75 quantile of chi-square over the mean square of what lies below it.
_CONSISTENCY = 1.86
_STEPS = 3
#: Least variance of each statistic.  That of f2 keeps texts of any length with two repeated lines, however rare those are.
_FLOOR = [0.01, 0.01, 0.1]
#: Among all languages, words may be several times longer than usual without being junk.
_FLOOR_ALL = [2.0, 0.01, 0.1]


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """Select through a generator, so that later uses of a column do not compute it again."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def text_statistics(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` and the counts of each whole text; null texts have no words."""
    kept = [F.col(f"`{c}`") for c in keep or []]
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITESPACE)) != "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+", -1))
    first = _once(docs, *kept, (F.length(text) - _without(text, WHITESPACE)).cast("long").alias("word_chars"),
                  _without(text, SYMBOLS).cast("long").alias("n_symbols"), lines.alias("lines"),
                  F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    n = F.size("words")
    windows = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1))),
                                              lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    second = _once(first, *kept, "word_chars", "n_symbols", n.cast("long").alias("n_words"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"))
    # Equal windows stand next to each other once sorted by hash; most texts have none and skip the sort.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    third = _once(second, *kept, "word_chars", "n_symbols", "n_words", "n_dup_lines", placed.alias("placed"))

    def repeated(x: Column, k: Column) -> Column:
        return ((x["h"] == F.get("placed", k - 1)["h"]) | (x["h"] == F.get("placed", k + 1)["h"]))

    starts = F.sort_array(F.transform(F.filter("placed", lambda x, k: F.coalesce(repeated(x, k), F.lit(False))),
                                      lambda x: x["i"]))
    fourth = _once(third, *kept, "word_chars", "n_symbols", "n_words", "n_dup_lines", starts.alias("starts"))
    covered = F.aggregate(F.transform("starts", lambda s, k: F.least(
        F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, x: a + x)
    return fourth.select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _distance(centre: str = "m", spread: str = "s") -> Column:
    """Squared Mahalanobis distance by forward substitution with the Cholesky factor of the covariance."""
    n, low, z = len(FEATURES), {}, []
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"{spread}{j}{i}") - sum((low[i, k] * low[j, k] for k in range(j)), F.lit(0.0))
            low[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / low[j, j]
        z.append((F.col(FEATURES[i]) - F.col(f"{centre}{i}") - sum((low[i, k] * z[k] for k in range(i)), F.lit(0.0))) / low[i, i])
    return sum((x * x for x in z), F.lit(0.0))


def _estimates(rows: DataFrame, keys: list[str], scale: float, floor: list[float]) -> DataFrame:
    """Mean and covariance per group; the floor keeps constant statistics from giving endless distances."""
    n = len(FEATURES)
    means = [F.avg(FEATURES[i]).alias(f"m{i}") for i in range(n)]
    spread = [(F.covar_pop(FEATURES[j], FEATURES[i]) * scale + (floor[i] if i == j else 0.0)).alias(f"s{j}{i}")
              for i in range(n) for j in range(i + 1)]
    return rows.groupBy(*keys).agg(*means, *spread, F.count("*").alias("members"))


def robust_estimates(rows: DataFrame, keys: list[str], floor: list[float], few: bool = False) -> DataFrame:
    """Centre, spread and ``members`` of the central part of each group; ``few`` groups are sent to every executor."""
    sent = F.broadcast if few else (lambda df: df)
    estimates = _estimates(rows, keys, 1.0, floor)
    for _ in range(_STEPS):
        placed = rows.join(sent(estimates), keys).withColumn("distance", _distance())
        limits = placed.groupBy(*keys).agg(F.percentile_approx("distance", _CENTRAL, 1000).alias("limit"))
        central = placed.select(*keys, *FEATURES, "distance").join(sent(limits), keys).where("distance <= limit")
        estimates = saved(_estimates(central, keys, _CONSISTENCY, floor))
    return estimates


def robust_distances(rows: DataFrame, min_members: int) -> DataFrame:
    """``rows`` with ``distance`` from the robust centre of their language and source.

    A group whose central part has under ``min_members`` documents is measured by its
    language, and by all documents if that is small too.
    """
    def packed(estimates: DataFrame, name: str, *keys: str) -> DataFrame:
        return estimates.select(*keys, F.struct(*[c for c in estimates.columns if c not in ("g_lang", "g_source", "g_all")]).alias(name))

    own = packed(robust_estimates(rows, ["g_lang", "g_source"], _FLOOR), "own", "g_lang", "g_source")
    language = packed(robust_estimates(rows, ["g_lang"], _FLOOR, few=True), "language", "g_lang")
    everything = packed(robust_estimates(rows, ["g_all"], _FLOOR_ALL, few=True), "everything")
    chosen = (F.when(F.col("own.members") >= min_members, F.col("own"))
              .when(F.col("language.members") >= min_members, F.col("language")).otherwise(F.col("everything")))
    estimates = (own.join(F.broadcast(language), "g_lang").crossJoin(F.broadcast(everything))
                 .select("g_lang", "g_source", chosen.alias("e")).select("g_lang", "g_source", "e.*"))
    return rows.join(estimates, ["g_lang", "g_source"]).withColumn("distance", _distance())


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", min_words: int = 20, max_repeated: int = 30,
                  max_distance: float = 60.0, min_members: int = 30, keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep`` (by default the id), its counts, base_failed and kept.

    ``base_failed``: under ``min_words`` words, or over ``max_repeated`` percent of
    them in repeated eight-word windows.  The others are kept unless they lie further
    than ``max_distance`` (squared) from their language and source.  Where the central part
    of these has under ``min_members`` documents, the whole language is the measure, and all
    documents if it is small too.  Null languages and sources form groups of their own.
    """
    keep = keep or [id_col]
    names = [f"c{i}" for i in range(len(keep))]
    renamed = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(keep, names)], F.col(text_col).alias("body"),
                          F.coalesce(lang_col, F.lit("")).alias("g_lang"), F.coalesce(source_col, F.lit("")).alias("g_source"))
    counts = text_statistics(renamed, "body", [*names, "g_lang", "g_source"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    rows = saved(counts.withColumn("base_failed", failed).withColumn("g_all", F.lit(0))
                 .withColumn("f0", 4 * F.log(F.greatest("word_chars", F.lit(1)) / words))
                 .withColumn("f1", F.log1p(200 * F.col("n_symbols") / words))
                 .withColumn("f2", F.log1p(20 * F.col("n_dup_lines") / F.sqrt(words))))
    good = robust_distances(rows.where(~F.col("base_failed")), min_members)
    stays = F.col("distance") <= max_distance
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = good.select(*names, *figures, stays.alias("kept"), "distance").unionByName(
        rows.where("base_failed").select(*names, *figures, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))
    return judged.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], *figures, "kept", "distance")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of ``documents``."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def drop_poor_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that the limits or the distances reject."""
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"), "lang", "source")
    return without(docs, judge_quality(keyed, "key").where(~F.col("kept")).select("key"), id_col, text_col)
