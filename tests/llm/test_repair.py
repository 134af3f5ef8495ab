"""Conversation repair against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from tributary.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def faults_of(turns):
    """(role, text, fault) of a conversation's turns in order."""
    seen, out = set(), []
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")):
        role, text = role or "", text or ""
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def brute(turns):
    """The least (cost, edits) with the turns they leave, by trying every edit of every turn."""
    ways = {("", ""): (0, [])}
    inserts = lambda ways: {key: min(v for v in found if v[0] == min(w[0] for w in found)) for key, found in _grown(ways).items()}
    for role, text, fault in faults_of(turns):
        ways = inserts(ways)
        new = {}
        for (edits, roles), (cost, kept) in ways.items():
            options = [("D", 2, None)]
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                options += [("K", extra, role)] + [("R", 1 + extra, other) for other in ("user", "assistant")]
            for edit, price, as_role in options:
                after = roles + (as_role[:1] or "?" if as_role is not None else "")
                if re.fullmatch("(s?(ua)*u?)", after):
                    new[edits + edit, after] = (cost + price, kept + ([(as_role, text)] if as_role is not None else []))
        ways = new
    done = [(cost, edits, kept) for (edits, roles), (cost, kept) in inserts(ways).items() if re.fullmatch("(s?(ua)+)?", roles)]
    return min(done, key=lambda way: way[:2])


def _grown(ways):
    grown = {key: [value] for key, value in ways.items()}
    for (edits, roles), (cost, kept) in ways.items():
        for n in (1, 2):
            role = "assistant" if roles[-1:] == "u" else "user"
            edits, roles, cost, kept = edits + "I", roles + role[0], cost + 5, kept + [(role, "")]
            grown.setdefault((edits, roles), []).append((cost, kept))
    return grown


def check(spark, conversations, seed=1):
    rows = [(conv_id, *turn, "x") for conv_id, turns in conversations.items() for turn in turns]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    report = {row.conv_id: row for row in repair.repair_report(turns).collect()}
    repaired = {}
    for row in repair.repair(turns).orderBy("conv_id", "position").collect():
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert set(report) == set(conversations)
    for conv_id, turns in conversations.items():
        cost, edits, kept = brute(turns)
        found, row = faults_of(turns), report[conv_id]
        initials = [role[:1] for role, _, _ in found]
        numbers = [turn for turn, _, _ in turns if turn is not None]
        assert (row.cost, row.audit) == (cost, edits), turns
        assert repaired.get(conv_id, []) == kept
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [sum(f == name for _, _, f in found) for name in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)


def test_random_conversations_match_a_search_through_all_edits(spark):
    draw = random.Random(7)
    texts = ["", None, " \t", "Yes.", "No!", "Why?", "cut off", "é.\n", "Yes."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    check(spark, {n: [(draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 5))]
                  for n in range(300)})


def test_long_runs_match_single_steps():
    draw = random.Random(3)
    for _ in range(200):
        kinds = [(draw.choice(["s", "u", "a", ""]), draw.randint(0, 3)) for _ in range(draw.randint(1, 4))]
        runs = [[kind, draw.randint(1, 40)] for kind in kinds]
        single = [[kind, 1] for kind, length in runs for _ in range(length)]
        assert repair.cheapest_edits(runs) == repair.cheapest_edits(single)


def test_a_very_long_conversation_and_an_empty_table(spark):
    turns = spark.range(60_000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text")
    row = repair.repair_report(turns).first()
    assert (row.cost, row.audit) == (30_000, "KR" * 30_000)
    assert repair.repair_report(turns.where("false")).collect() == [] == repair.repair(turns.where("false")).collect()
