"""Conversations from quotes, on mail made up for the test."""

from __future__ import annotations

import pytest

from trendreport.llm.quotations import conversations_from_quotes

SCHEMA = "message_id string, sent int, text string, depth string"


def rebuilt(spark, rows):
    df = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(3)
    return sorted(conversations_from_quotes(df).collect(), key=lambda r: (r.conversation_id or "", r.position, r.text))


def test_replies_follow_what_they_quote(spark):
    rows = [
        ("a", 1, "Shall we meet\non Monday?\n\nBring the plan."),
        ("b", 2, "> Shall we meet on  monday?\nYes, at ten."),
        ("c", 3, ">> Shall we meet\r\n>> on Monday?\r\n> Yes, at ten.\r\n\r\nToo early."),
        ("d", 4, "> > Yes, at ten.\n> a line nobody wrote\nSecond level only."),
        ("e", 5, "> Never written\nAlone."),
        ("f", 0, "> Too early.\nBefore its original."),
    ]
    got = [(r.message_id, r.conversation_id, r.reply_to, r.depth, r.position, r.text) for r in rebuilt(spark, rows)]
    assert got == [
        ("a", "a", None, 0, 0, "Shall we meet\non Monday?\n\nBring the plan."),
        ("b", "a", "a", 1, 1, "Yes, at ten."),
        ("c", "a", "b", 2, 2, "Too early."),
        ("d", "a", "b", 2, 3, "Second level only."),
        ("e", "e", None, 0, 0, "Alone."),
        ("f", "f", None, 0, 0, "Before its original."),
    ]


def test_a_long_chain_and_a_message_that_most_others_quote(spark):
    chain = [(f"c{i:03}", i, f"> step {i - 1}\nstep {i}") for i in range(70)]
    quoting = [(f"q{i:04}", 1000 + i, f"> hello all\nanswer {i}") for i in range(900)]
    got = rebuilt(spark, [*chain, ("hello", 999, "Hello all"), *quoting])
    assert [(r.message_id, r.depth, r.position) for r in got if r.conversation_id == "c000"] == [
        (f"c{i:03}", i, i) for i in range(70)]
    many = [r for r in got if r.conversation_id == "hello"]
    assert [r.position for r in many] == list(range(901)) and {r.reply_to for r in many[1:]} == {"hello"}


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
def test_replies_stay_with_the_latest_of_messages_that_open_alike(spark, merge_partitions):
    rows, want = [], []
    for i in range(300):
        rows += [(f"o{i}", 10 * i, "Hello all"), (f"r{i}", 10 * i + 1, f"> Hello all\nanswer {i}\n\nBest wishes"),
                 (f"s{i}", 5000 + i, f"> answer {i}\n>\n> Best wishes\nlate {i}\n\nBest wishes")]
        want += [(f"o{i}", f"o{i}", None), (f"r{i}", f"o{i}", f"o{i}"), (f"s{i}", f"o{i}", f"r{i}")]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, merge_partitions)
    try:
        got = rebuilt(spark, [*rows, rows[1]])
    finally:
        spark.conf.unset(key)
    assert sorted({(r.message_id, r.conversation_id, r.reply_to) for r in got}) == sorted(want)


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [("a", 1, "first"), ("a", 1, "first"), ("b", 2, "> first\nsecond"), ("b", 2, "> first\nsecond"),
            (None, None, None), ("n", 3, ""), ("m", 4, ">" * 20_000), ("l", 5, "word " * 100_000)]
    got = [(r.message_id, r.conversation_id, r.reply_to, r.position, len(r.text)) for r in rebuilt(spark, rows)]
    assert got == [(None, None, None, 0, 0), ("a", "a", None, 0, 5), ("a", "a", None, 0, 5), ("b", "a", "a", 1, 6),
                   ("b", "a", "a", 1, 6), ("l", "l", None, 0, 499_999), ("m", "m", None, 0, 0), ("n", "n", None, 0, 0)]
    assert rebuilt(spark, []) == []
