"""Conversation repair against a shortest-path search and against plain Python on made-up conversations."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from engagekit.llm import repair

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def shortest(rows):
    """Least (cost, edits) for rows ``(role initial, mark)`` by trying readings in that order."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, n, last = heapq.heappop(heap)
        if n == len(rows) and last in ("", "a"):
            return cost, edits
        if (n, last) in seen:
            continue
        seen.add((n, last))
        made = [(5, "I", n, new) for new in "ua"]
        if n < len(rows):
            role, mark = rows[n]
            heapq.heappush(heap, (cost + 2, edits + "D", n + 1, last))
            if mark != "d":
                extra = 5 * (mark == "t")
                made += [(extra, "K", n + 1, role), (extra + 1, "R", n + 1, "u"), (extra + 1, "R", n + 1, "a")]
        for more, edit, place, new in made:
            if new in NEXT[last]:
                heapq.heappush(heap, (cost + more, edits + edit, place, new))


def test_cheapest_edits_match_shortest_path():
    rng = random.Random(1)
    for length in [*range(12)] * 60 + [700]:
        messages = [(rng.choice("suaua-"), rng.choice("kkkktd"), rng.choice([1, 1, 1, 3])) for _ in range(length)]
        rows = [(role, mark if copy == 0 else "d") for role, mark, copies in messages for copy in range(copies)]
        assert repair.cheapest_edits(messages) == shortest(rows)


def repaired(rows):
    """Report and transcript of one conversation's ``(turn, role, text)``, message by message."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    faults, said = [], set()
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in said else
                      "truncated" if end not in ".!?" else None)
        said.add((role, text))
    initials = [role[:1] for _, _, role, _ in rows]
    marks = {"blank": "d", "duplicate": "d", "truncated": "t", None: "k"}
    cost, edits = shortest([(i, marks[f]) for i, f in zip(initials, faults)])
    lines, last, left = [], "", iter(rows)
    for edit in edits:
        _, _, role, text = ("", "", "", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    turns = {t for timed, t, _, _ in rows if timed}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def results(rows, spark, monkeypatch=None):
    schema = "conv_id long, turn long, role string, text string, place string, conversation string"
    df = spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema).repartition(5)
    report, messages = repair.repair_conversations(df)
    digests = {r.conv_id: r.sha256 for r in repair.transcript_digests(messages).collect()}
    assert {r.edit for r in messages.select("edit").distinct().collect()} <= {"keep", "rerole", "insert"}
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256(b"").hexdigest())) for r in report.collect()}


def test_conversations_match_plain_python(spark, monkeypatch):
    """Made-up chats with missing roles, texts, turns and ids, copies, and one chat over many blocks."""
    monkeypatch.setattr(repair, "BLOCK", 16)
    rng = random.Random(4)
    texts = ["Yes.", "No!", "and then", "", " \n", None, "Why? ", "…", "ok.\t", "é" * 5000 + "."]
    rows = []
    for conv in [*range(60), None, *[7] * 150]:
        for _ in range(rng.randint(0, 6)):
            row = (conv, rng.choice([None, *range(9)]) if conv != 7 else rng.randint(0, 400),
                   rng.choice(["system", "user", "user", "assistant", "assistant", None, "", "tool"]),
                   rng.choice(texts) if rng.random() < .6 else f"Text {rng.random()}.")
            rows += [row] * rng.choice([1, 1, 1, 2, 5])
    given = defaultdict(list)
    for conv, *row in rows:
        given[conv].append(row)
    assert results(rows, spark) == {conv: repaired(chat) for conv, chat in given.items()}


def test_a_message_repeated_in_one_third_of_all_rows(spark):
    spark.conf.set("engagekit.skew.hotKeyRows", "20")
    try:
        rows = [(1, turn, "user", "Same.") for turn in range(300)] + [(n, 0, "user", f"{n}.") for n in range(2, 500)]
        got = results(rows, spark)
    finally:
        spark.conf.unset("engagekit.skew.hotKeyRows")
    assert got[1] == repaired([row[1:] for row in rows[:300]]) and len(got) == 499


def test_no_conversations(spark):
    assert results([], spark) == {}
    assert re.fullmatch("[KRDI]*", repair.cheapest_edits([("a", "k", 1)])[1])
