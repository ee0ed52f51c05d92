"""Leaks that cover only a part of a benchmark item."""

import pytest

from cerrado.llm import decontamination


@pytest.mark.parametrize("n_words, quoted, leaks", [(59, 35, True), (200, 100, True), (200, 13, True), (200, 12, False), (14, 9, True)])
def test_quoted_part_of_an_item(spark, n_words, quoted, leaks):
    # Made-up words.
    item = [f"w{i}" for i in range(n_words)]
    text = " ".join(["before", *item[1:1 + quoted], "after"])
    docs = spark.createDataFrame([(1, text), (2, "nothing of it")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.matched_words) for r in decontamination.find_leaks(docs, items).collect()]
    assert found == ([(1, 7, quoted)] if leaks else [])
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == ({2} if leaks else {1, 2})


def test_common_words_of_a_short_item_are_no_leak(spark):
    # Made-up question and texts.
    docs = spark.createDataFrame([(1, "What is the capital of a small firm?"), (2, "Q: what is the capital of France? A: it is old"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is the capital of France?")], "item_id long, text string")
    assert [(r.doc_id, r.matched_words) for r in decontamination.find_leaks(docs, items).collect()] == [(2, 6)]
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items, block_bytes=1).collect()} == {1, 3}
    assert decontamination.drop_leaks(docs.limit(0), items).count() == decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == 3
