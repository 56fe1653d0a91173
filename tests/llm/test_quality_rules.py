"""Which documents the quality rules reject; all text here is made up."""

from __future__ import annotations

import random

from marketpulse.llm import quality_rules
from tests.llm.conftest import SCHEMA, WORDS


def lines(rng: random.Random, n: int, longer: str = "") -> list[str]:
    return [" ".join(rng.choice(WORDS) + longer for _ in range(6)) for _ in range(n)]


def kept(spark, rows: list[tuple]) -> dict[int, bool]:
    docs = spark.createDataFrame([(i, "\n".join(own), lang, source, None) for i, own, lang, source in rows], SCHEMA)
    return {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(docs).collect()}


def test_short_texts_with_a_repeated_line_stay(spark):
    rng = random.Random(3)
    rows = [(i, lines(rng, 12), "en", "web") for i in range(60)]
    for i, n in ((100, 1), (101, 2)):
        own = lines(rng, 8)
        rows.append((i, own + own[::5][:n], "en", "web"))
    assert all(kept(spark, rows).values())


def test_small_sources_and_rare_languages_are_judged(spark):
    rng = random.Random(4)
    rows = [(i, lines(rng, 12), "en", f"site{i % 12}") for i in range(60)]
    rows += [(100 + i, lines(rng, 12, "ungsweise"), "xx", "web") for i in range(3)]
    junk = {200: "en", 201: "xx"}
    rows += [(i, [x.replace(" ", " #$|* ") for x in lines(rng, 12)], lang, "site1") for i, lang in junk.items()]
    assert {i for i, stays in kept(spark, rows).items() if not stays} == set(junk)
