"""Time of the personal data scan on texts made up to be hard for it."""

import time

import pytest

from marketpulse.llm.personal_data import build_automaton, find_spans


@pytest.mark.parametrize("part", ["token=abcdefg", "account DE", "password: ", "key=1", "https://a:b", "12 Main ", "a@b.c"])
def test_repeated_cues_take_time_in_proportion(part):
    text, automaton = part * (1_000_000 // len(part)), build_automaton()
    start = time.perf_counter()
    find_spans(text, automaton)
    assert time.perf_counter() - start < 10


def test_a_value_without_digits_hides_no_later_one():
    # Made-up credentials.
    spans = find_spans("token=abcdefghijklmnopqrst password=abcdefgh12345678", build_automaton())
    assert [k for *_, k in spans] == ["secret"]
