"""Personal data in text: anchors found by one automaton, boundaries by small local parsers.

The automaton reports at-signs, plus signs, digits, URL schemes and cue words.
Each anchor has a parser that expands to both sides and validates what it found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.blocks import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "account", "secret", "login", "address"]
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RUN = re.compile(r"\+[0-9][ ().0-9-]++")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?))?[ ]?[:#=]?[ ]?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9][0-9-]{4,32}[0-9])(?![A-Za-z0-9])")
_SECRET = re.compile(r""" ?[:=] ?["']?([^\s"',;]{8,})""")
_LOGIN = re.compile(r"[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]+")
_STREET_AFTER = re.compile(r" (?:\w+ ){0,3}[0-9]{1,5}\b")
_STREET_BEFORE = re.compile(r"\b[0-9]{1,5} (?:[A-Z]\w+ ){1,3}$")

#: Words that announce an account, a secret or a street.
ACCOUNT_CUES = ["account", "acct", "iban", "konto", "compte", "cuenta"]
SECRET_CUES = ["password", "passwd", "secret", "token", "api_key", "apikey"]
STREET_CUES = [" Street", " Avenue", " Road", " Lane"]
STREET_FIRST_CUES = ["Calle ", "Avenida ", "Rue "]


def build_automaton() -> ahocorasick.Automaton:
    anchors = {str(d): "digit" for d in range(10)} | {"@": "at", "+": "plus", "://": "scheme"}
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        anchors |= {form: kind for cue in cues for form in (cue, cue.capitalize(), cue.upper())}
    anchors |= {cue: "street" for cue in STREET_CUES} | {cue: "street_first" for cue in STREET_FIRST_CUES}
    automaton = ahocorasick.Automaton()
    for anchor, kind in anchors.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every validated span, by start and then in the order of KINDS."""
    spans = []
    done = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended, valid or not
    run_end = 0
    for last, (anchor, size) in automaton.iter(text):
        start, end = last + 1 - size, last + 1
        if anchor == "digit":
            if start < run_end:
                continue
            run_end = _DIGITS.match(text, start).end()
            if start >= done["ip"] and (m := _IP.match(text, start)):
                done["ip"] = m.end()
                if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.groups()):
                    spans.append((start, m.end(), "ip"))
            if start >= done["card"] and (m := _CARD.match(text, start)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((start, m.end(), "card"))
        elif anchor == "at":
            left = start
            while left > done["email"] and text[left - 1] in _LOCAL:
                left -= 1
            if left < start and (m := _DOMAIN.match(text, end)):
                done["email"] = m.end()
                spans.append((left, m.end(), "email"))
        elif anchor == "plus":
            if start >= done["phone"] and (m := _PHONE_RUN.match(text, start)):
                found = m[0].rstrip(" ().-")
                if len(found) > 3:
                    done["phone"] = start + len(found)
                    if 10 <= sum(c.isdigit() for c in found) <= 15:
                        spans.append((start, start + len(found), "phone"))
        elif anchor == "account":
            if end >= done["account"] and (m := _ACCOUNT.match(text, end)):
                done["account"] = m.end(1)
                spans.append((m.start(1), m.end(1), "account"))
        elif anchor == "secret":
            if end >= done["secret"] and (m := _SECRET.match(text, end)):
                done["secret"] = m.end(1)
                if any(c.isdigit() for c in m[1]):
                    spans.append((m.start(1), m.end(1), "secret"))
        elif anchor == "scheme":
            if (m := _LOGIN.match(text, end)) and end >= done["login"]:
                done["login"] = m.end()
                spans.append((end, m.end(), "login"))
        elif anchor == "street":
            window = max(done["address"], start + 1 - 60)
            if m := _STREET_BEFORE.search(text[window:start + 1]):
                done["address"] = end
                spans.append((window + m.start(), end, "address"))
        elif start >= done["address"] and (m := _STREET_AFTER.match(text, end - 1)):
            done["address"] = m.end()
            spans.append((start, m.end(), "address"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id as ``doc_id`` and its ``spans``.

    Offsets count code points and ends are exclusive.  Emails, IP addresses, card
    and phone numbers are matched from left to right without overlaps within a
    kind; a candidate that fails validation is passed over as a whole.  Null and
    empty texts have no spans.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(text.as_py() or "", automaton)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(scan, f"doc_id {id_type}, spans {SPANS}")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in its text replaced by its kind in angle brackets; overlapping spans merge."""
    names = docs.columns
    place = names.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            texts = []
            for text in batch.column(place).to_pylist():
                out, at = [], 0
                for start, end, kind in find_spans(text or "", automaton):
                    if start >= at:
                        out += [text[at:start], f"<{kind}>"]
                    at = max(at, end)
                texts.append("".join([*out, text[at:]]) if out else text)
            columns = [*batch.columns]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(scan, docs.schema)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: counts by kind, all spans, and a digest of the four common kinds."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
