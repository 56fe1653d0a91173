"""Token ids equal the tokenizer's own, and windows hold the wanted mixture."""

from __future__ import annotations

from collections import Counter, deque

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketpulse.llm import packing

PLAIN = Tokenizer.from_file(packing.tokenizer_path())
PARTS = ["word", " ", "  ", "\n", "\t", ",", "'s", "'", "é", "×", " ", " ", "\x1c", "12", "(a)", "中文", "<|endoftext|>", "<|end", "🙂", "."]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=6))
def test_ids_are_those_of_a_plain_call(texts):
    got = [x.tolist() for x in packing.token_ids(pa.array(texts, pa.string()), *packing._tokenizer(packing.tokenizer_path()))]
    assert got == [PLAIN.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_window_is_near_the_mixture_of_twenty_sources():
    shares = {f"s{k:02}": 1.0 / (k + 1) for k in range(20)}
    total, rng = sum(shares.values()), np.random.default_rng(5)
    queues, owner = {}, {}
    for name, share in shares.items():
        sizes = rng.integers(20, 1500, int(1500 * share) + 1)
        queues[name] = deque([(name, k), int(n)] for k, n in enumerate(sizes))
        owner |= {(name, k): name for k in range(len(sizes))}
    dry = 0.8 * min(sum(n for _, n in q) * total / shares[s] for s, q in queues.items())
    used, pieces = {}, 0
    for doc, _, n, window, _ in packing.fill_windows(queues, shares, {}, 2048):
        used.setdefault(window, Counter())[owner[doc]] += n
        pieces += 1
    full = [used[w] for w in range(int(dry // 2048))]
    apart = [sum(abs(c[s] / 2048 - shares[s] / total) for s in shares) / 2 for c in full]
    assert len(full) > 20 and max(apart) < 0.12, max(apart)
    assert all(sum(used[w].values()) == 2048 for w in list(used)[:-1])


def test_words_of_earlier_texts_are_not_encoded_again(monkeypatch):
    encode, seen = packing._encoded, []
    monkeypatch.setattr(packing, "_encoded", lambda texts, tok: seen.extend(texts) or encode(texts, tok))
    tokenizer, known = packing._tokenizer(packing.tokenizer_path()), packing._Known()
    first, second = "one two three, four", "four two (three) one five, two"
    for text in (first, second):
        seen.clear()
        assert [x.tolist() for x in packing.token_ids(pa.array([text]), *tokenizer, known)] == [PLAIN.encode(text, add_special_tokens=False).ids]
    assert "five" in "".join(seen) and "two" not in "".join(seen)


def test_ids_stay_right_when_remembered_words_are_dropped(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_CHUNKS", 12)
    tokenizer, known, rng = packing._tokenizer(packing.tokenizer_path()), packing._Known(), np.random.default_rng(3)
    for _ in range(60):
        texts = ["".join(rng.choice([*PARTS, " river", " stone", " " + "long" * 12], 9)) for _ in range(3)]
        got = [x.tolist() for x in packing.token_ids(pa.array(texts), *tokenizer, known)]
        assert got == [PLAIN.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(known.chunks) <= 12 and max(map(len, known.chunks.to_pylist()), default=0) <= packing.KNOWN_BYTES
