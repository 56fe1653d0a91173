"""Documents that the tests build: all text here is made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["stone", "river", "Lamp", "under", "green", "copper", "bird", "walks", "slowly", "paper", "é́tude", "ñandú",
         "window", "cold", "seven", "market", "salt", "quiet", "engine", "harbour", "letter", "north", "grain", "silver"]


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", " ", ". ", ",\t", "\n"]) for _ in range(n))


def make_texts() -> list[str | None]:
    """Plain, repeated, nearly repeated and odd texts, with invented personal data."""
    rng = random.Random(5)
    texts: list[str | None] = [prose(rng, rng.choice([5, 30, 80, 300])) for _ in range(60)]
    shared = prose(rng, 40).replace("\n", " ")
    texts += [f"{prose(rng, 20)}\n  {shared} \n{prose(rng, 20)}" for _ in range(5)]
    texts += [f"{prose(rng, 20)}\n{shared.upper()}\n{shared}" for _ in range(2)]
    base = prose(rng, 200).split(" ")
    for i in range(40):
        near = list(base)
        near[i * 3 % len(near)] = f"changed{i}"
        texts.append(" ".join(near))
    texts += [texts[0]] * 3 + [None, None, "", " ", "\n\n", "one", "one two three", "ONE two Three", "a\x0b\x0cb\xa0c", "x" * 3000,
              "ab " * 2000, prose(rng, 8000)]
    texts += ["mail a.b+c@site.example.org, a@b, @x.yy, q@w.e.r@t.yy then 10.0.0.1 and 300.1.1.1 or 1.2.3.4.5",
              "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +49 (30) 1234-5678. or +1 2",
              "++49 30 12345678 x 0010.002.3.4 4111111111111111@mail.test +4111111111111111"]
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return {3 * i + 1: t for i, t in enumerate(make_texts())}


@pytest.fixture(scope="session")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3 % 2}", None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("nothing")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "conv_id long, turn int, role string, text string").write.parquet(f"{path}/conversations.parquet")
    return str(path)
