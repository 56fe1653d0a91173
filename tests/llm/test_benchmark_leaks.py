"""Which passages count as benchmark leaks; all questions here are made up."""

from __future__ import annotations

from marketpulse.llm import benchmark_leaks


def leaks(spark, question: str, texts: list[str]) -> list[int]:
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(r["doc_id"] for r in benchmark_leaks.find_leaks(docs, items).collect())


def test_one_changed_value_does_not_hide_a_leak(spark):
    question = ("The baker sells 12 rolls and then 12 buns before noon, and the people who come from the harbour "
                "in the early evening take whatever is left on the long wooden shelf.")
    mostly = "They sell 12 rolls and 12 buns and 12 cakes and 12 pies, how many are gone?"
    assert leaks(spark, question, [question.replace("12 buns", "13 buns")]) == [0]
    assert leaks(spark, mostly, [mostly.replace("12", "31").replace("31 pies", "32 pies"),
                                 "They sell 1 rolls and 2 buns and 3 cakes and 4 pies, how many are gone?"]) == [0]


def test_signs_before_numbers(spark):
    question = "One lamp costs $12 and shipping is (3 extra) while a coupon gives -5 off, so what is paid?"
    changed = question.replace("$12", "$47").replace("(3", "(8").replace("-5", "-9")
    assert leaks(spark, question, [changed]) == [0]
