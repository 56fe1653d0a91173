"""The language model learns which word follows which."""

import random

import numpy as np
import pyarrow as pa

from marketpulse.llm import language_model


def test_actual_words_before_tell_the_next(spark):
    # Made-up words: all first words end alike, so their endings don't tell what follows.
    rng = random.Random(3)
    pairs = [(f"first{i}aa", f"second{i % 50}b{i % 20}") for i in range(200)]
    texts = [" ".join(w for p in rng.choices(pairs, k=40) for w in p) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = language_model.vocabulary(docs).localCheckpoint()
    model = language_model.train(docs, words)
    seen = [f"{a} {b}" for a, b in pairs[60:160]]
    mixed = [f"{a} {b}" for (a, _), (_, b) in zip(pairs[60:160], pairs[61:161])]
    asked = spark.createDataFrame(list(enumerate(seen + mixed)), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(asked, words, model).collect()}
    gain = np.array([score[i] - score[i + 100] for i in range(100)])
    assert gain.mean() > 1 and (gain > 0).mean() > 0.95


def test_chances_of_all_words_sum_to_one(spark):
    rng = random.Random(4)
    names = [f"w{i}{e}" for i in range(120) for e in ("ab", "cd", "ef")]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(names, k=50))) for i in range(200)], "doc_id long, text string")
    words = language_model.vocabulary(docs).localCheckpoint()
    model = language_model.train(docs, words)
    # Every part of a class is counted once, with the chance of the decisions that lead to it after one given word.
    hashes, endings, codes, starts = language_model.tokens(pa.array([f"{names[7]} {w}" for w in names]))
    classes, chance = model.class_of(hashes, endings), np.ones(len(codes))
    for at, way, odd, *_ in model.decisions(model.odds(), hashes, classes, codes, starts):
        chance[at] /= 1 + np.exp((1 - 2 * way) * odd)
    second, parts = starts[:-1] + 1, {}
    for token in second:
        parts[classes[codes[token]], model.part_of(hashes)[codes[token]]] = chance[token]
    assert 0.9 < sum(parts.values()) <= 1.0001
