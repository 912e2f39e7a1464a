"""Benchmark items in documents, verbatim and with other values."""

from __future__ import annotations

import re

from ledgerspark.llm import decontamination as dc

# made-up questions
ITEMS = [
    (1, "A train leaves at 7 with 120 passengers and Anna sees 7 of them leave after 35 km. How many passengers are left then?"),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank."),
    (3, "what is the answer"),
    (4, "Too short"),
    (5, None),
    (6, ""),
]


def found(spark, docs, items=ITEMS):
    documents = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    return {(r.doc_id, r.item_id): r.verbatim for r in dc.find_benchmark_items(documents, benchmark).collect()}


def test_copies_with_other_values(spark, monkeypatch):
    question = ITEMS[0][1]
    other = question.replace("120", "1,500").replace("7", "9").replace("Anna", "Omar").replace("35 km", "8.5 miles")
    mixed = question.replace("at 7", "at 8").replace("sees 7", "sees 9")
    docs = [
        (10, f"Some words first, {question} And more."),
        (11, other),
        (12, mixed),
        (13, "x " * 50_000 + ITEMS[1][1].upper().lower()),
        (14, "tell me what is the answer now"),
        (15, "Too short"), (16, None), (17, ""), (None, ITEMS[1][1]), (18, "The quick brown fox jumps over the dog."),
        (10, f"Some words first, {question} And more."),
    ]
    expected = {(10, 1): True, (11, 1): False, (12, 1): False, (13, 2): True, (14, 3): True, (15, 4): True, (None, 2): True}
    assert found(spark, docs) == expected
    monkeypatch.setattr(dc, "PART", 7)
    assert found(spark, docs) == expected


def test_items_under_four_words_are_found_verbatim_only(spark):
    # made-up questions
    items = [(1, "Who wrote Hamlet?"), (2, "3 apples"), (3, "Why?"), (4, "What is the capital city of the country of Brimwick today?")]
    docs = [(1, "So who wrote hamlet, and"), (2, "Who wrote Macbeth? Ann, with 4 apples or 13 apples"), (3, "3 apples. Why"), (4, items[3][1])]
    assert found(spark, docs, items) == {(1, 1): True, (3, 2): True, (3, 3): True, (4, 4): True}


def test_short_item_behind_other_words(spark):
    items = [(1, "Which river runs through the old town of Brimwick today")]
    docs = [(1, "they asked\nWhich river runs through the old town of Brimwick today and left"), (2, "Which river runs through it")]
    assert found(spark, docs, items) == {(1, 1): True}


def test_names_in_lower_case_and_at_the_start(spark):
    # made-up questions
    clips = (
        "Natalia sold clips to 48 of her friends in April, and then she sold half as many clips in May. "
        "How many clips did Natalia sell altogether in April and May?"
    )
    items = [(1, clips), (2, "Tom has 3 apples and buys 4 more apples"), (3, "Where did Anna leave 5 of her books")]
    docs = [
        (1, clips.lower()),
        (2, "Ann has 5 apples and buys 6 more apples"),
        (3, "So it was. Ann has 5 apples and buys 6 more apples"),
        (4, "so where did anna leave 7 of her books"),
    ]
    assert found(spark, docs, items) == {(1, 1): True, (2, 2): False, (3, 2): False, (4, 3): False}


def test_items_full_of_numbers(spark):
    # made-up questions
    items = [
        (1, "Find the median of 3, 7, 9, 12, 15, 20, 22, 31."),
        (2, "What is 15 + 27 - 8 + 3?"),
        (3, "Find the largest of the whole numbers in this list: 3, 7, 9, 12, 15, 20"),
    ]
    docs = [
        (1, f"Next: {items[0][1]} Then rest."),
        (2, f"Next: {items[1][1]} Then rest."),
        (3, items[2][1].replace("3, 7, 9, 12, 15, 20", "4, 8, 10, 13, 16, 21")),
        (4, "Find the median of 4, 8, 10, 13, 16, 21, 23, 32. What is 16 + 28 - 9 + 4?"),
    ]
    assert found(spark, docs, items) == {(1, 1): True, (2, 2): True, (3, 3): False}


def test_few_words_need_consistent_values(spark):
    items = [(1, "Add 3 plums and 3 pears then 5 figs")]
    docs = [(1, "Add 4 plums and 4 pears then 6 figs"), (2, "Add 4 plums and 6 pears then 6 figs")]
    assert found(spark, docs, items) == {(1, 1): False}


def test_many_items_with_the_same_form(spark):
    items = [(i, f"How many apples are left if {i} of the {i + 500} apples in the basket are eaten") for i in range(300)]
    assert found(spark, [(1, items[7][1]), (2, "How many apples are there")], items).keys() == {(1, i) for i in range(300)}


def test_every_planted_item_and_no_other(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet")
    rows = {(r.doc_id, r.item_id) for r in dc.find_benchmark_items(documents, benchmark).collect()}
    plain = lambda t: " ".join(re.findall(r"[^\W\d_]+", (t or "").lower()))
    texts = [(r.doc_id, f" {plain(r.text)} ") for r in documents.collect()]
    assert rows == {(d, r.item_id) for r in benchmark.collect() for d, t in texts if f" {plain(r.text)} " in t}
    assert rows


def test_empty_tables(spark):
    assert found(spark, []) == {}
    assert found(spark, [(1, "a b c d e f g h")], []) == {}
