"""Phrases against a count of every phrase of a small corpus."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketpulse.llm import phrases
from marketpulse.llm.bit_filter import FILTER_BITS


def plain_phrases(rows, places, min_count):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n, kept = total[lang], []
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and f[p] >= f[p[i:j]]}
        for p in candidates - covered:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:places])]
    return sorted(found)


@pytest.mark.parametrize("places,min_count,wave", [(2000, 100, 16), (40, 3, 2), (7, 2, 3)])
def test_matches_a_full_count(spark, sf_small, texts, monkeypatch, places, min_count, wave):
    monkeypatch.setattr(phrases, "WAVE", wave)
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    rows += [(None if i % 2 else "en", t) for i, t in texts.items()] + [("xx", "a a a a a a a a a")] * 40
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = phrases.top_phrases(docs, places=places, min_count=min_count).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, places, min_count)


@pytest.mark.parametrize("rows", [[], [(None, None)], [("en", " . ")]])
def test_tables_without_phrases(spark, rows):
    assert phrases.top_phrases(spark.createDataFrame(rows, "lang string, text string")).count() == 0


@pytest.mark.parametrize("places", [2000, 2])
def test_first_words_that_share_a_filter_bit(spark, monkeypatch, places):
    monkeypatch.setattr(phrases, "WAVE", 2)
    names = [f"w{i}" for i in range(30_000)]
    bits = phrases.word_ids(pa.array(["en"] * len(names)), pa.array(names)) >> np.uint64(64 - FILTER_BITS)
    order = np.argsort(bits, kind="stable")
    at = np.flatnonzero(np.diff(bits[order]) == 0)[0]
    rare, common = names[order[at]], names[order[at + 1]]
    rows = [("en", f"{rare} stone")] * 4 + [("en", f"{common} river")] * 40 + [("en", f"{common} lake")] * 9
    got = phrases.top_phrases(spark.createDataFrame(rows, "lang string, text string"), places=places, min_count=3).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, places, 3)


def test_texts_reach_python_a_few_megabytes_at_once(spark, monkeypatch):
    def watched(step):
        def run(batches):
            for batch in batches:
                assert batch.nbytes < 3 << 20
                yield from step(iter([batch]))
        return run

    encoder = phrases._encoder
    monkeypatch.setattr(phrases, "_word_counts", watched(phrases._word_counts))
    monkeypatch.setattr(phrases, "_encoder", lambda frequent: watched(encoder(frequent)))
    docs = spark.range(4000).repartition(1).selectExpr("'en' AS lang", "repeat('one two. ', 250) AS text")
    assert [tuple(r) for r in phrases.top_phrases(docs).collect()] == [
        ("en", 1, "one two", 1_000_000, 1_000_000, 1_000_000, 2_000_000, 2000)]
