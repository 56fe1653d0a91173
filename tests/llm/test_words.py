"""Words of texts that reach a task in slices."""

import re

import numpy as np
import pyarrow as pa
import pytest

from marketpulse.llm.source_divergence import _count_terms
from marketpulse.llm.words import lower_letters, split_words, text_slices

TEXTS = ["One two", "Three", "ÉTÉ four FIVE six", "", "Seven\teight", "nine TEN ten", "Eleven"]


@pytest.mark.parametrize("size", [1, 12, 1000])
def test_words_of_slices(size):
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], ["text"])
    got = []
    for part in text_slices(iter([batch]), 0, size):
        words = split_words(part.column(0))
        got += [words.distinct.take(pa.array(c)).to_pylist() for c in np.split(words.codes, words.starts[1:-1])]
    assert got == [re.sub("[A-Z]", lambda m: m[0].lower(), t).split() for t in TEXTS]


def test_lower_letters_of_a_cast_slice():
    part = pa.array(TEXTS).slice(2, 3).cast(pa.large_string())
    assert lower_letters(part).to_pylist() == ["ÉtÉ four five six", "", "seven\teight"]


def test_terms_of_a_slice():
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 7), pa.array(["web"] * 7), pa.array(TEXTS)], ["lang", "source", "text"])
    assert sorted(_count_terms(batch.slice(4))["term"].to_pylist()) == ["eight", "eleven", "nine", "seven", "ten"]
