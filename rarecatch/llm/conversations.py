"""Repair the structure of conversations with the cheapest edits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: Edits in the order that decides between audits of equal cost; END closes an audit.
END, DELETE, INSERT, KEEP, REROLE = range(5)
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
NEVER = 1 << 40

#: What may follow: at the start, after the system's turn, after the user's, after the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])
ROLES = np.array(["", "system", "user", "assistant"])
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

REPAIRED = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def faults(turns: list[dict]) -> list[int]:
    """The first fault of each turn: blank, a role and text seen before, or no final punctuation."""
    seen, found = set(), []
    for turn in turns:
        text = (turn["text"] or "").strip(WHITE)
        said = (turn["role"], turn["text"])
        found.append(BLANK if not text else DUPLICATE if said in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(said)
    return found


def edit_graph(roles: np.ndarray, fault: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(cost, optimal, leads)``: each node's cheapest cost to the end, and per edit whether it starts such a
    path and which node it leads to.

    Node ``4 * place + state`` stands before the turn at ``place``. Conversation ``c`` has the places
    ``first[c]`` up to ``first[c + 1] - 1``; its last place is its end, whose role and fault mean
    nothing. All conversations take the same step of the cost recursion together, from their ends back.
    """
    n, states = len(roles), np.arange(4)
    cost = np.full((n, 4), NEVER)
    choices = np.full((n, 4, 5), NEVER)
    leads = np.zeros((n, 4, 5), np.int64)
    ends, lengths = first[1:] - 1, np.diff(first)
    place = np.arange(n)
    leads[:, :, END] = 4 * place[:, None] + states
    leads[:, :, INSERT] = 4 * place[:, None] + NEXT
    leads[:, :, DELETE] = 4 * (place + 1)[:, None] + states
    leads[:, :, REROLE] = 4 * (place + 1)[:, None] + NEXT
    fits = (roles[:, None] == NEXT) | ((roles[:, None] == SYSTEM) & (states == START))
    leads[:, :, KEEP] = 4 * (place + 1)[:, None] + roles[:, None]
    stays = fault[:, None] % TRUNCATED == SOUND
    extra = np.where(fault == TRUNCATED, TRUNCATED_COST, 0)[:, None]
    choices[ends[:, None], [START, ASSISTANT], END] = 0
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    for back, some in enumerate(active):
        at = ends[order[:some]] - back
        if back:
            below = cost[at + 1]
            choices[at, :, DELETE] = below + COST[DELETE]
            choices[at, :, REROLE] = np.where(stays[at], below[:, NEXT] + COST[REROLE] + extra[at], NEVER)
            kept = np.take_along_axis(below, np.broadcast_to(roles[at][:, None], below.shape), axis=1)
            choices[at, :, KEEP] = np.where(stays[at] & fits[at], kept + COST[KEEP] + extra[at], NEVER)
        best = choices[at].min(axis=2)
        for _ in range(2):  # an insertion stays at its place, and two of them lead back to the same state
            choices[at, :, INSERT] = best[:, NEXT] + COST[INSERT]
            best = np.minimum(best, choices[at, :, INSERT])
        cost[at] = best
    optimal = (choices == cost[:, :, None]) & (cost < NEVER)[:, :, None]
    return cost.ravel(), optimal.reshape(-1, 5), np.minimum(leads, 4 * n - 1).reshape(-1, 5)


def doubled(step: np.ndarray) -> list[np.ndarray]:
    """Where 1, 2, 4, ... steps lead, up to the first power that brings every node to its end."""
    pointers = [step]
    while (pointers[-1] != step[pointers[-1]]).any():
        pointers.append(pointers[-1][pointers[-1]])
    return pointers


def least_audits(optimal: np.ndarray, leads: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(edits, nodes, conversation)`` along the least optimal audit of each start node, ends left out.

    Ranks order all nodes by the first 1, 2, 4, ... letters of their audits: each round joins a node's
    rank with that of the node its pointer reaches, and doubles the pointer. Of its optimal edits a node
    takes the one with the least letter and then the least rank behind it. The pointers of these edits,
    doubled, give the node after any number of edits at once.
    """
    n = np.arange(len(leads))
    rank = optimal.argmax(axis=1)
    for pointer in doubled(leads[n, rank]):
        _, rank = np.unique(rank * (len(n) + 5) + rank[pointer], return_inverse=True)
    edit = np.where(optimal, np.arange(5) * len(n) + rank[leads], NEVER).argmin(axis=1)
    pointers = doubled(leads[n, edit])
    length, node = np.zeros(len(starts), np.int64), starts.copy()
    for bit in reversed(range(len(pointers))):  # the longest jumps that stop short of the end
        far = pointers[bit][node]
        short = edit[far] != END
        node, length = np.where(short, far, node), length + (short << bit)
    length += edit[starts] != END
    conversation = np.repeat(np.arange(len(starts)), length)
    steps = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    nodes = starts[conversation]
    for bit, pointer in enumerate(pointers):
        nodes = np.where(steps >> bit & 1, pointer[nodes], nodes)
    return edit[nodes], nodes, conversation


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        talks = batch.column(1).to_pylist()
        found = [faults(turns) for turns in talks]
        first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in talks])]).astype(np.int64)
        role = np.array([INITIALS.get((t["role"] or "")[:1], START) for turns in talks for t in [*turns, {"role": None}]], int)
        fault = np.array([f for some in found for f in [*some, SOUND]], int)
        cost, optimal, leads = edit_graph(role, fault, first)
        starts = 4 * first[:-1]
        edits, nodes, conversation = least_audits(optimal, leads, starts)
        bounds = np.searchsorted(conversation, np.arange(len(talks) + 1))
        follows = (role[1:] == NEXT[role[:-1]]) & (role[:-1] != START)
        rows = []
        for c, (turns, bad) in enumerate(zip(talks, found)):
            some = slice(bounds[c], bounds[c + 1])
            repaired = []
            for node, what in zip(nodes[some].tolist(), edits[some].tolist()):
                if what != DELETE:
                    turn = {"role": None, "text": ""} if what == INSERT else turns[node // 4 - first[c]]
                    role_now = turn["role"] if what == KEEP else str(ROLES[NEXT[node % 4]])
                    repaired.append({"role": role_now, "text": turn["text"]})
            legal = int(follows[first[c] : first[c] + max(len(turns) - 1, 0)].sum())
            rows.append(
                {
                    "key": batch.column(0)[c].as_py(),
                    **{name: bad.count(f) for name, f in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))},
                    "illegal": max(len(turns) - 1, 0) - legal,
                    "cost": int(cost[starts[c]]),
                    "audit": LETTERS[edits[some]].tobytes().decode(),
                    "repaired": repaired,
                }
            )
        said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        counts = [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
        schema = pa.schema([("key", batch.schema.field(0).type), *counts, ("audit", pa.string()), ("repaired", said)])
        yield pa.RecordBatch.from_pylist(rows, schema)


def missing_turns(turns: str) -> Column:
    """How many turn numbers between the least and the greatest are absent."""
    numbers = F.filter(F.transform(turns, lambda t: t["turn"]), lambda n: n.isNotNull())
    return F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long")


def repair_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and the turns after it.

    A repaired conversation is empty, or an optional system turn and then pairs of a user's and an
    assistant's turn; roles are read by their first letter. Turns are kept, given another
    role, deleted, or inserted with an empty text; blank and repeated turns are always deleted, and
    keeping one that ends without ``.``, ``!`` or ``?`` costs extra. ``audit`` holds the edits'
    initials in order, the least of all equally cheap ones. ``gaps`` counts absent turn numbers, ``illegal`` neighbours
    whose roles may not follow each other.

    Turns are taken by number (null first), then by role and text. A null text is blank, a null or
    unknown role has to be changed, rows with a null key form one conversation, other columns are
    ignored, and an empty table gives no rows. A conversation is one unit of work, like a
    document: its audit and its repaired turns are one row.
    """
    number, who, what = (F.col(c).cast(t) for c, t in ((turn, "long"), (role, "string"), (text, "string")))
    said = F.struct(number.alias("turn"), who.alias("role"), what.alias("text"))
    talks = turns.groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    kind = talks.schema["key"].dataType.simpleString()
    told = talks.select(F.struct("key", missing_turns("turns").alias("gaps")).alias("key"), "turns")
    found = told.mapInArrow(_repair, f"key struct<key:{kind},gaps:bigint>, {REPAIRED}")
    return found.select(F.col("key.key").alias(key), F.col("key.gaps").alias("gaps"), *[c for c in found.columns if c != "key"])
