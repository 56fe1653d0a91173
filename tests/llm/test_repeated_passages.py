"""Texts longer than the portions in which they are searched."""

from __future__ import annotations

import random

import numpy as np

from marketpulse.llm import repeated_passages


def test_a_passage_across_the_cuts_of_long_texts_goes(spark):
    rng = random.Random(3)
    first = "".join(rng.choices("abcdefghij ", k=1_300_000))
    second = "".join(rng.choices("klmnopqrst ", k=600_000)) + "Z" + first[400_000:1_150_000] + "Z" + "tail"
    docs = spark.createDataFrame([(1, first), (2, second), (3, "Z" + first[:49] + "Z"), (4, "Z" + first[-50:] + "Z"), (5, None)],
                                 "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert got == {1: (1_300_000, 0, 0), 2: (1_350_006, 750_000, 1), 3: (51, 0, 0), 4: (52, 50, 1), 5: (0, 0, 0)}


def test_portions_hold_every_window_once():
    sizes = np.array([0, 10, 49, 50, 3 * repeated_passages.PIECE_BYTES + 49, 0, 51, repeated_passages.PIECE_BYTES + 50, 7, 0])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    data = np.random.default_rng(1).integers(0, 256, starts[-1]).astype(np.uint8)
    seen, rows = [], set()
    for part, borders, row, place in repeated_passages.pieces(data, starts, 50):
        assert len(part) <= 2 * repeated_passages.PIECE_BYTES and (part == data[place:place + len(part)]).all()
        owner, begin, end, _ = repeated_passages.segments(part, borders, 50)
        rows |= set(row.tolist())
        seen += [(row[o], place + i) for o, b, e in zip(owner, begin, end) for i in range(b, e - 49)]
    wanted = [(i, b + k) for i, (b, n) in enumerate(zip(starts, sizes)) for k in range(n - 49)]
    assert seen == wanted and rows == set(range(len(sizes)))
