"""Conversations rebuilt from quotations alone."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rarecatch.llm.quotations import link_quotations

# messages made up for the test
MESSAGES = [
    (1, "Shall we meet on Monday?\n\nBring the plans."),
    (2, "On Friday, Ann wrote:\n> Shall we  meet on monday?\n\nYes, at ten."),
    (3, "> On Friday, Ann wrote:\n>> Shall we meet on Monday?\n> Yes, at ten.\r\n\r\nToo early."),
    (4, "> Bring\n> the plans.\nWhich ones?"),
    (5, "Something else."),
    (6, "> never said\nWho said that?"),
    (7, "> Something else.\n> > Too early.\nI agree."),
    (8, None),
    (9, ""),
    (10, "> Shall we meet on Monday?"),
    (11, "Something else."),
    (12, "word " * 50_000 + "\n" + "> deep" * 3),
]
REPLIES = {2: 1, 3: 2, 4: 1, 7: 5, 10: 1}
GROUPS = {2: 1, 3: 1, 4: 1, 7: 5, 10: 1}


def test_replies_and_conversations(spark):
    rows = [*MESSAGES, MESSAGES[1], (None, "no key")]
    df = spark.createDataFrame(rows, "message_id long, text string").withColumn("Reply_To", F.lit("old"))
    out = link_quotations(df).collect()
    assert len(out) == len(rows)
    for r in out:
        key = r["message_id"]
        assert r["reply_to"] == REPLIES.get(key) and r["conversation_id"] == GROUPS.get(key, key)
    own = {r["message_id"]: r["own_text"] for r in out}
    assert own[2] == "Yes, at ten." and own[3] == "Too early." and own[10] == own[8] == ""
    assert own[1] == MESSAGES[0][1]
    order = [(r["conversation_id"] or -1, r["message_id"] or -1) for r in out]
    assert order == sorted(order)


def test_conversations_that_share_texts(spark):
    # messages made up for the test: three talks begin alike and give one common answer
    rows = []
    for talk in range(3):
        rows += [
            (10 * talk, "Hello, how can I help?"),
            (10 * talk + 1, f"> Hello, how can I help?\n\nQuestion {talk}."),
        ]
    rows += [(40 + talk, f"> > Hello, how can I help?\n> Question {talk}.\n\nPlease restart it.") for talk in range(3)]
    rows += [(50 + talk, f"> > Question {talk}.\n> Please restart it.\n\nThanks, {talk}.") for talk in range(3)]
    out = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    got = {r["message_id"]: (r["reply_to"], r["conversation_id"]) for r in out}
    for talk in range(3):
        start = 10 * talk
        assert got[start] == (None, start) and got[start + 1] == (start, start)
        assert got[40 + talk] == (start + 1, start) and got[50 + talk] == (40 + talk, start)


def test_empty_table(spark):
    assert link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_introductions_with_addresses(spark):
    # messages made up for the test
    rows = [
        (1, "Shall we meet?"),
        (2, "On Mon, 5 Jan 2026 at 10:00, Ann Lee <ann@example.org> wrote:\n> Shall we meet?\n\nYes."),
        (3, "On Mon, 5 Jan 2026 at 11:00, Bob Ray\n<bob@example.org> wrote:\n> Yes.\n\nFine."),
        (4, "On Monday I am away.\nAnn <ann@example.org> wrote:\n> Shall we meet?\n\nNo."),
        (5, f"{'long name ' * 100}wrote:\n> Fine.\n\nGood. She wrote:\nnothing"),
        (6, "> On Mon, Bob Ray\n> <bob@example.org> wrote:\n> > Yes.\n>\n> Fine.\n\nAgreed."),
    ]
    out = {r[0]: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    own = {k: r["own_text"] for k, r in out.items()}
    assert own == {
        1: "Shall we meet?",
        2: "Yes.",
        3: "Fine.",
        4: "On Monday I am away.\n\nNo.",
        5: "Good. She wrote:\nnothing",
        6: "Agreed.",
    }
    assert {k: r["reply_to"] for k, r in out.items()} == {1: None, 2: 1, 3: 2, 4: 1, 5: 3, 6: 3}


def _units(parts):
    """(level, content, size) of each passage, and of the first two, three and more in a row."""
    yield from ((level, ((0, body),), len(body)) for level, body in parts)
    for of in (0, 1):
        row = sorted(((level - of, i, body) for i, (level, body) in enumerate(parts) if level >= of), key=lambda x: x[:2])
        for n in range(2, len(row) + 1):
            if row[0][0] == 0:
                yield of, tuple((level, body) for level, _, body in row[:n]), sum(len(body) for *_, body in row[:n])


def test_against_a_search_of_all_messages(spark):
    # messages made up for the test from few sentences, so that many share passages and whole quotations
    draw = random.Random(5)
    sentences = [f"sentence {i} {'of some length ' * (i % 4)}end" for i in range(40)]
    messages = {}
    for key in draw.sample(range(10_000), 400):
        levels = draw.choice([[0], [0, 0], [1, 0], [1, 1, 0], [2, 1, 0], [1], [3, 2, 2, 1, 0]])
        messages[key] = [(level, draw.choice(sentences)) for level in levels]
    holders = defaultdict(Counter)
    for key, parts in messages.items():
        for level, content, _ in _units(parts):
            if level == 0:
                holders[content][key] += 1
    want = {}
    for key in sorted(messages):
        found = []
        for level, content, size in _units(messages[key]):
            before = [k for k in holders.get(content, ()) if k < key]
            if level and before:
                found.append((-level, sum(holders[content].values()) == 1, size, max(before)))
        source = max(found)[3] if found else None
        want[key] = (source, key if source is None else want[source][1])
    text = lambda parts: "\n\n".join(f"{'> ' * level}{body.upper().replace(' OF', '  of')}" for level, body in parts)
    names = ["row", "id", "root", "node", "_node", "source", "a.b"]
    df = spark.createDataFrame([(k, text(p)) for k, p in messages.items()], "message_id long, text string")
    out = link_quotations(df.select("*", *[F.col("message_id").alias(n) for n in names])).collect()
    assert {r["message_id"]: (r["reply_to"], r["conversation_id"]) for r in out} == want
    assert all(r[n] == r["message_id"] for r in out for n in names)
