"""Every job gives an empty result, not an error, for empty tables."""

from __future__ import annotations

import pytest

from marketpulse.llm import (benchmark_leaks, conversations, language_model, line_dedup, near_duplicates, packing,
                             personal_data, quality_model, quality_rules, repeated_passages)

JOBS = [benchmark_leaks.leaked_passages, conversations.rendered_conversations, language_model.text_likelihoods,
        line_dedup.common_lines_removed, near_duplicates.document_groups, packing.packed_documents,
        personal_data.personal_data_report, quality_model.quality_scores, quality_rules.quality_verdicts,
        repeated_passages.repeated_passages_removed]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_conversation_snapshots_collapse(spark):
    # Invented turns: 1 and 2 are beginnings of 3; 4 equals 3; 5 ends differently.
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", x) for c, said in
             {1: "a", 2: "ab", 3: "abc", 4: "abc", 5: "abd"}.items() for t, x in enumerate(said)] + [(3, 0, "user", "a"), (None, 0, "user", "x")]
    rows = conversations.render_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r["conv_id"], r["n_turns"]) for r in rows) == [(3, 3), (5, 3)]


def test_changed_numbers_are_still_a_leak(spark):
    # Invented questions.
    items = spark.createDataFrame([(1, "A baker sells 12 rolls and then 12 buns before noon, how many goods are gone by then?")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "So: A baker sells 31 rolls and then 31 buns before noon, how many goods are gone by then? Tell us."),
        (2, "So: A baker sells 31 rolls and then 44 buns before noon, how many goods are gone by then? Tell us."),
        (3, None), (4, "A baker sells rolls.")], "doc_id long, text string")
    assert [(r["doc_id"], r["verbatim"]) for r in benchmark_leaks.find_leaks(docs, items).collect()] == [(1, False)]
