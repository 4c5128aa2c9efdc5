"""Conversation repair against a search through all edits."""

import hashlib
import heapq
import random
import re

import pytest

from halfstar.llm import turn_repair
from halfstar.llm.turn_repair import repair, repair_digests

# Made-up turns: every role and every kind of damaged text.
TEXTS = ["Fine.", "Also fine!", "cut off", "", " \t", "Why?", "x.\n", "é"]
ROLES = ["user", "assistant", "system", "tool", "", None]


def cheapest(rows):
    """(cost, audit, repaired turns) by Dijkstra's search over all edits of ``rows``, in order."""
    seen, todo, done = set(), [(0, "", 0, ())], set()
    for role, text in rows:
        seen.add((role, text))
    heap = todo
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        roles = "".join(r[:1] for r, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        # a repaired beginning matters only by what may follow it
        key = (at, roles[-1:], len(roles) == 1)
        if key in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(key)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, out))
            blank, repeated = not re.search(r"[^\x20\x09-\x0D]", text), (role, text) in rows[:at]
            if not blank and not repeated:
                extra = 0 if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else 3
                if role[:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, (*out, (other, text))))


def expected(rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows), key=lambda r: (r[:3], r[3].encode()))
    turns = [r[1] for r in rows if r[0]]
    texts = [r[2:] for r in rows]
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    for k, (role, text) in enumerate(texts):
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults["blank" if not bare else "duplicate" if (role, text) in texts[:k] else "truncated" if bare[-1] not in ".!?" else ""] += 1
    cost, audit, out = cheapest(texts)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(texts, texts[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_repairs_match_a_search_through_all_edits(spark, partitions):
    rng = random.Random(5)
    talks = {k: [(rng.choice([None, *range(6)]), rng.choice(ROLES[:2] * 3 + ROLES), rng.choice(TEXTS[:2] * 2 + TEXTS) + rng.choice(["", str(k) + "."]))
                 for _ in range(rng.randint(1, 9))] for k in range(150)}
    talks[None] = [(0, "user", "Hello."), (1, "assistant", None)]
    talks[900] = [(k, "user" if k % 3 else "assistant", f"Turn {k}.") for k in range(300)]
    rows = [(c, *r, "p", 1) for c, talk in talks.items() for r in talk]
    # long conversations are split over several parts when there are many partitions
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string, part int")
        ids = spark.createDataFrame([(c,) for c in [*talks, 77777]], "conv_id long")
        found = {r[0]: tuple(r)[1:] for r in repair_digests(table, ids).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found.pop(77777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {c: expected(talk) for c, talk in talks.items()}


def test_a_long_conversation_stays_cheap_to_repair():
    edits = turn_repair.chain([{"steps": [
        {"entry": 0, "top": top, "cost": cost, "edits": edits} for top, cost, edits in turn_repair.parse("uau" * 30_000, 0, True)]}])
    assert edits[0] <= 4 * 30_000


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, turns = repair(none)
    assert report.count() == turns.count() == repair_digests(none, none).count() == 0
