"""Near duplicates inside a family of texts that follow one template; all texts are made up."""

import random

from marketpulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, __id int"


def template_family(n, pairs):
    rng = random.Random(11)
    base = [f"w{rng.randrange(5000)}" for _ in range(110)]

    def changed(words, k):
        words = list(words)
        for i in rng.sample(range(len(words)), k):
            words[i] = f"x{rng.randrange(10**9)}"
        return words

    texts = [changed(base, 4) for _ in range(n)]
    texts += [changed(texts[i], 2) for i in range(pairs)]
    return [" ".join(t) for t in texts]


def test_links_inside_a_template_family(spark):
    texts = template_family(1200, 150)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    parent = list(range(len(sets)))

    def head(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = 0
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if 100 * both >= 80 * (len(x) + len(sets[j]) - both):
                links += 1
                a, b = sorted((head(i), head(j)))
                parent[b] = a
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    joined = [i for i in range(len(sets)) if head(i) != i]
    found = sum(got[i] != i for i in joined)
    assert links >= 100 and found >= 0.95 * len(joined)
    # No group holds texts that no chain of links joins.
    assert all(head(i) == head(g) for i, g in got.items())


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(30)) for k in "abc")
    rows = [(1, a, 0), (2, a, 0), (2, b, 0), (2, b, 0), (3, c, 0), (None, a, 0), (4, None, 0), (5, "", 0)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA).drop("__id")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, a), (2, b), (3, c), (0, a), (4, ""), (5, "")])
