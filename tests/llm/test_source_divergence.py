import pytest

from marketpulse.llm.source_divergence import SOURCE_DIVERGENCE_SQL, document_source_divergence, source_divergence
from tests.conftest import assert_same_as_sql


def test_matches_sql(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        assert_same_as_sql(document_source_divergence(spark, folder), folder, SOURCE_DIVERGENCE_SQL)


def test_small_table_by_hand(spark):
    # Made-up documents: two sources with one word each, and a group without any term.
    rows = [(i, "Ñu 1 A-a" if i % 2 else "ñu", "x", "s1" if i % 2 else "s2", 0) for i in range(60)] + [(99, None, "x", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int")
    got = {(r.source, r.part, r.item): r.value for r in source_divergence(docs).collect()}
    share = lambda c, n, v: 1 + 10**9 * (c + 5) // (n + 5 * v)
    # "Ñ" keeps its case: only A-Z are lower-cased, so "Ñu", "a" and "ñu" are the three kept terms.
    p = {"s1": [share(c, 90, 3) for c in (30, 60, 0)], "s2": [share(c, 30, 3) for c in (0, 0, 30)], "": [share(0, 0, 3)] * 3}
    for a in p:
        for b in p:
            if a != b:
                assert got[a, "pair", b] == sum(abs(x - y) for x, y in zip(p[a], p[b]))
    assert got["s2", "term", "ñu"] == p["s2"][2] - share(30, 120, 3)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "few words", "x", "s"), (1, "few words", "x", "t")]])
def test_tables_without_kept_terms(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.value for r in source_divergence(docs).collect()] == [0] * (2 if len(rows) == 2 else 0)
