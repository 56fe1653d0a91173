"""Results over whole texts equal those of short, slow Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from marketpulse.llm import language_model, line_dedup, near_duplicates, packing, personal_data, quality_rules, repeated_passages

SPACE = "[\\x20\\x09-\\x0D]"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_common_lines(spark, folder, texts):
    def key(line):
        line = re.sub(f"^{SPACE}+|{SPACE}+$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), line)

    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    expected = {}
    for i, own in lines.items():
        kept = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    got = {r[0]: tuple(r[1:]) for r in line_dedup.common_lines_removed(spark, folder).collect()}
    assert got == expected and sum(v[1] for v in got.values()) > 5


def test_text_counts(spark, folder, texts):
    expected = {}
    for i, text in texts.items():
        words = re.findall("[^\\x20\\x09-\\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        full = [x for x in (text or "").split("\n") if re.search("[^\\x20\\x09-\\x0D]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
                       len(full) - len(set(full)), len(repeated), failed)
    rows = quality_rules.quality_verdicts(spark, folder).collect()
    assert {r["doc_id"]: tuple(r[1:7]) for r in rows} == expected
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_personal_data(spark, folder, texts):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in twice) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    for row in personal_data.personal_data_report(spark, folder).collect():
        spans = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, texts[row["doc_id"]] or "") if valid(kind, m[0])]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        assert row["base_sha256"] == sha(listed), (texts[row["doc_id"]][:200], listed, row["spans"])


def test_packing_is_a_round_trip(spark, folder, texts):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(packing.tokenizer_path())
    pieces = packing.pack_documents(line_dedup.read_table(spark, folder, "documents"), packing.tokenizer_path()).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"]) > 0
        assert p["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p["ids"]))
        by_doc[p["doc_id"]].append(p)
        by_window[p["sequence_id"]].append(p)
    assert set(by_doc) == set(texts)
    for i, own in by_doc.items():
        own.sort(key=lambda p: p["start"])
        assert sum((p["ids"] for p in own), []) == tok.encode(texts[i] or "", add_special_tokens=False).ids + [1]
    for own in by_window.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048


def test_windows_follow_the_wanted_mixture():
    from collections import deque

    queues = {s: deque([k, 700] for k in range(40)) for s in "ab"}
    names = {}
    used = defaultdict(Counter)
    for source in "ab":
        for item in queues[source]:
            item[0] = f"{source}{item[0]}"
            names[item[0]] = source
    for doc, _, n, window, _ in packing.fill_windows(queues, {"a": 3.0, "b": 1.0}, {}, 1000):
        used[window][names[doc]] += n
    assert all(used[w] == {"a": 750, "b": 250} for w in range(30))
    assert sum(sum(c.values()) for c in used.values()) == 2 * 40 * 700
    assert all(sum(used[w].values()) == 1000 for w in range(56))


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates.document_groups(spark, folder).collect()
    assert {r["doc_id"]: tuple(r[1:4]) for r in rows} == {i: (len(sets[i]), group[i], group[i] == i) for i in ids}


def test_text_likelihoods(spark, folder, texts):
    def tokens(text):
        return re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    times = Counter(t for i, text in texts.items() if zlib.crc32(str(i).encode()) % 10 for t in tokens(text))
    total = sum(times.values())
    rows = language_model.text_likelihoods(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        base = sum(math.log10((times[t] + 0.1) / (total + 0.1 * (len(times) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in times for t in own), total)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, -base)
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0) and r["score"] < 0


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    c = language_model.CLASSES
    model = language_model.ClassModel(np.array([], np.int64), rng.normal(size=(c, c)), rng.normal(size=(c, c)),
                                      rng.normal(size=(language_model.PAIR_FEATURES, c)), np.zeros(c), np.zeros(c))
    assert np.allclose(np.exp(model.log_classes(np.arange(c * c))).sum(1), 1)


def test_repeated_passages(spark, folder, texts):
    holders: dict[bytes, int] = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        for k in range(len(data) - 49):
            holders.setdefault(data[k:k + 50], i)
    expected = {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if holders[data[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, out in zip(data, gone) if not out)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.repeated_passages_removed(spark, folder).collect()}
    assert got == expected and sum(v[1] for v in got.values()) > 1000


def test_chunked_token_ids_equal_those_of_whole_texts():
    # Made-up text with the white space, marks and letters that a chunk may start or end with.
    texts = pa.array(["", " ", "a  b \n\n c　 d", "x\x1c y \x85q", "it's é's ×. ÷ …. don't!' 1.5,é, à la.  <|endoftext|> he'll\t\tgo "])
    tok, widths = packing._tokenizer(packing.tokenizer_path())
    for part in (texts, texts[2:], texts[:0]):
        whole = [tok.encode(t, add_special_tokens=False).ids for t in part.to_pylist()]
        assert [x.tolist() for x in packing.token_ids(part, tok, widths)] == whole
