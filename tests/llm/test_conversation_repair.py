"""Conversation repair against a shortest-path search over single edits, on made-up conversations."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from playlens.llm.conversation_repair import cheapest, conversation_digests, ordered_turns, repair_conversations, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def expected(rows):
    """Faults, cost, audit and repaired lines of one conversation, by Dijkstra's search."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda y: (y[0] is not None, y[0] or 0, y[1], y[2]))
    numbers = [t for t, _, _ in rows if t is not None]
    faults, seen = [], set()
    for _, role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in ("", "a"):
            break
        for role in set("ua") & set(NEXT[state]):
            heapq.heappush(heap, (cost + 2, audit + "I", at, role, (*lines, NAMES[role] + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, lines))
            if faults[at] in ("", "truncated"):
                extra = faults[at] != ""
                if role[:1] and role[:1] in NEXT[state]:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))
                for new in set("ua") & set(NEXT[state]):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, new, (*lines, f"{NAMES[new]}:{text}")))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversations():
    draw = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None, "", "umpire"], ["Yes.", "No!", "Perhaps", "", " \t\n", None, "Why? ", "日本", "Yes."]
    held = {k: [(draw.choice([None, *range(9)]), draw.choice(roles[: draw.choice([2, 3, 7])]), draw.choice(texts)) for _ in range(draw.randrange(1, 12))] for k in range(150)}
    held[200] = [(t, "ua"[t % 2] == "u" and "user" or "assistant", f"Line {t}." * (500 if t == 3 else 1)) for t in range(301) if t != 77]
    held[201] = [(None, None, None)] * 3
    return held


def test_repairs_match_a_search_over_single_edits(spark):
    held = conversations()
    rows = [(c, t, r, x, "p", 1) for c, turns in held.items() for t, r, x in turns]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.range(200, 204).withColumnRenamed("id", "conv_id").unionByName(spark.range(150).withColumnRenamed("id", "conv_id")))
    assert {r["conv_id"]: tuple(r)[1:] for r in found.collect()} == {c: expected(held.get(c, [])) for c in [*range(150), *range(200, 204)]}
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).count() == 0


def test_repaired_turns_are_sound(spark):
    rows = [(c, t, r, x, "p", 1) for c, turns in conversations().items() for t, r, x in turns]
    ordered = ordered_turns(spark.createDataFrame(rows, SCHEMA))
    turns = repaired_turns(ordered, repair_report(ordered))
    roles = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", F.substring("role", 1, 1).alias("r")))).alias("x"))
    for row in roles.collect():
        assert [x["turn"] for x in row["x"]] == list(range(len(row["x"])))
        assert re.fullmatch("s?(ua)+", "".join(x["r"] for x in row["x"]))
    assert conversation_digests(turns).count() == roles.count()


def test_long_conversations_cost_as_much_as_their_parts():
    assert cheapest("") == (0, "") and cheapest("-" * 5) == (15, "D" * 5)
    assert cheapest("ua" * 50_000) == (0, "K" * 100_000)
    assert cheapest("s" + "uu" * 40) == (80, "K" + "KR" * 40)
