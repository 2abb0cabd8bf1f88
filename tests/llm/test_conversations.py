"""Conversation repair against a plain search over all edits; all turns are made up for the tests."""

import hashlib
import heapq
import random

from listpanel.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost and least edit string, by Dijkstra's search over (cost, edits)."""
    seen, todo = set(), [(0, "", 0, "")]
    faults, earlier = [], set()
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("gone" if not body or (role, text) in earlier else "" if body[-1] in ".!?" else "late")
        earlier.add((role, text))
    while todo:
        cost, edits, at, last = heapq.heappop(todo)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        follows = "a" if last == "u" else "u"
        heapq.heappush(todo, (cost + 2, edits + "I", at, follows))
        if at < len(turns):
            heapq.heappush(todo, (cost + 3, edits + "D", at + 1, last))
            if faults[at] != "gone":
                late, initial = faults[at] == "late", turns[at][0][:1]
                heapq.heappush(todo, (cost + late + 2, edits + "R", at + 1, follows))
                if initial == follows or (initial == "s" and last == ""):
                    heapq.heappush(todo, (cost + late, edits + "K", at + 1, initial))


def applied(turns, edits):
    out, at, last = [], 0, ""
    for edit in edits:
        follows = "assistant" if last == "u" else "user"
        if edit == "I":
            out.append((follows, ""))
        else:
            role, text = turns[at]
            at += 1
            if edit == "D":
                continue
            out.append((role if edit == "K" else follows, text))
        last = out[-1][0][0]
    return out


def random_turns(rng, n):
    roles, texts = ["user", "assistant", "system", "", "tool"], ["Yes.", "No", " ", "Why?", "Go!\n", "a b.", "c", "d."]
    return [(rng.choice(roles[:2] if rng.random() < 0.8 else roles), rng.choice(texts) + (str(i) + "." if rng.random() < 0.6 else "")) for i in range(n)]


def test_repairs_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(C, "CHUNK_BITS", 2)  # conversations of more than four turns span several chunks
    rng = random.Random(5)
    cases = {i: random_turns(rng, rng.choice([1, 2, 3, 5, 9, 30])) for i in range(120)}
    rows = [(i, t, role or None, text) for i, turns in cases.items() for t, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in C.repair_report(spark.createDataFrame(rows, SCHEMA), spark.range(121).toDF("conv_id")).collect()}
    assert len(found) == 121
    for i, turns in cases.items():
        r = found[i]
        assert (r.cost, r.audit) == cheapest(turns), turns
        kept = applied(turns, r.audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()
        initials = [role[:1] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert tuple(found[120])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_faults_and_repaired_turns(spark):
    rows = [(None, None, "user", "Hi."), (None, 2, "user", "Hi."), (None, 5, None, None), (None, 6, "assistant", "so"), (7, 0, "assistant", "x" * 300000)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("extra", "x")
    audits = C.conversation_audits(turns).cache()
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {None: (2, 1, 1, 1, 3, 7, "KDDK"), 7: (0, 0, 0, 1, 0, 3, "D")}
    kept = [tuple(r) for r in C.repaired_turns(turns, audits).collect()]
    assert kept == [(None, 0, "K", "user", "Hi."), (None, 1, "K", "assistant", "so")]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert C.repair_report(empty, empty).collect() == []
