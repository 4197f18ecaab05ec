"""Repairs of conversations against a search through all edits."""

from __future__ import annotations

import heapq
import random
import re

from rarecatch.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def slow_repair(turns):
    """Cheapest cost and least audit: a search over (cost, audit), the first complete one wins."""
    seen, bad = set(), []
    for role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        bad.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return {f: bad.count(f) for f in ("blank", "duplicate", "truncated")} | {"cost": cost, "audit": audit, "repaired": list(out)}
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", i, roles + role[0], (*out, (role, ""))))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles, out))
            if bad[i] in ("", "truncated"):
                extra = 5 if bad[i] else 0
                was, text = turns[i]
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, roles + ((was or "?")[:1] or "?"), (*out, (was, text))))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", i + 1, roles + role[0], (*out, (role, text))))


def test_repairs_equal_a_search_through_all_edits(spark):
    # turns made up for the test
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", None, "More. "]
    talks = {}
    for key in range(400):
        roles = [rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]) for _ in range(rng.randint(0, 9))]
        talks[key] = [(role, f"{key}{i} {t}" if t and rng.random() < 0.7 else t) for i, role in enumerate(roles) for t in [rng.choice(texts)]]
    rows = [(key, i, role, text, "x") for key, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {key for key, turns in talks.items() if turns}
    for key, row in got.items():
        want = slow_repair(talks[key])
        assert {c: row[c] for c in want if c != "repaired"} == {c: v for c, v in want.items() if c != "repaired"}, talks[key]
        assert [(t["role"], t["text"]) for t in row["repaired"]] == want["repaired"]
        initials = "".join((role or "?")[0] for role, _ in talks[key])
        assert row["illegal"] == sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def test_gaps_nulls_and_long_conversations(spark):
    # turns made up for the test
    rows = [(1, 3, "user", "a.", ""), (1, 7, "assistant", "b.", ""), (1, None, "system", "c.", ""), (2, None, "user", "a.", "")]
    rows += [(None, 1, "user", "no key", ""), (None, 1, "user", "no key", "")]
    rows += [(3, i, "user" if i % 2 else "assistant", f"{i}.", "") for i in range(5_000)]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1]["gaps"], got[1]["audit"], got[1]["cost"]) == (3, "KKK", 0)
    assert (got[2]["gaps"], got[2]["audit"], got[2]["cost"]) == (0, "D", 2)
    assert (got[None]["audit"], got[None]["duplicate"]) == ("DD", 1)
    assert (got[3]["audit"], got[3]["gaps"], got[3]["illegal"]) == ("D" + "K" * 4998 + "D", 0, 0)


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
