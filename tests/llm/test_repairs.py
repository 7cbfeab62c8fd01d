"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random

from flightops.llm.repairs import cheapest_edits, repair_conversations

SPACE = " \t\n\x0b\x0c\r"


def faults(rows):
    """First fault of each (role, text)."""
    seen, found = set(), []
    for role, text in rows:
        inked = text.strip(SPACE)
        found.append("blank" if not inked else "duplicate" if (role, text) in seen else "truncated" if inked[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def fits(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return not roles or (rest and len(rest) % 2 == 0 and rest == "ua" * (len(rest) // 2))


def search(rows, most_inserts=3):
    """Cheapest (cost, audit, repaired lines) over all ways to edit."""
    best = None
    options = []
    for (role, text), fault in zip(rows, faults(rows)):
        ways = [("D", 2, None)]
        if fault in ("", "truncated"):
            extra = 5 if fault else 0
            ways += [("K", extra, (role, text)), ("R", 1 + extra, ("user", text)), ("R", 1 + extra, ("assistant", text))]
        options.append(ways)
    inserts = [("I", 5, ("user", "")), ("I", 5, ("assistant", ""))]
    for chosen in itertools.product(*options):
        for count in range(most_inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), count):
                for added in itertools.product(inserts, repeat=count):
                    edits = []
                    for i in range(len(rows) + 1):
                        edits += [a for a, place in zip(added, places) if place == i] + list(chosen[i:i + 1])
                    lines = [line for _, _, line in edits if line]
                    if fits("".join(role[:1] for role, _ in lines)):
                        own = (sum(cost for _, cost, _ in edits), "".join(letter for letter, _, _ in edits), lines)
                        if best is None or own[:2] < best[:2]:
                            best = own
    return best


def test_repairs_equal_a_search_over_all_edits(spark):
    # Made-up turns with every fault, unknown roles and a turn without a number.
    chance = random.Random(3)
    chats = {conv: [(turn if turn else None, chance.choice(["system", "user", "assistant", "tool"]),
                     chance.choice(["Yes.", "No!", "cut off", " ", "Why?", "Well."])) for turn in range(chance.randint(1, 4))]
             for conv in range(60)}
    turns = [(conv, *turn, "extra") for conv, rows in chats.items() for turn in rows]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(c,) for c in [*chats, 99]], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(df, ids).collect()}
    assert len(found) == 61
    assert (found[99].cost, found[99].audit, found[99].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    for conv, rows in chats.items():
        plain = [(role, text) for _, role, text in rows]
        cost, audit, lines = search(plain)
        row, kinds = found[conv], faults(plain)
        assert (row.cost, row.audit) == (cost, audit), rows
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        initials = [role[0] for role, _ in plain]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == 0


def test_long_runs_cost_as_much_as_turn_by_turn():
    for length in (1, 2, 7, 64, 1000, 4097):
        cost, audit = cheapest_edits(bytes([4] * length))  # users only
        # Every second one becomes an assistant; an odd one out is dropped.
        assert cost == length // 2 + (2 if length % 2 else 0)
        assert len(audit) == length


def test_gaps_nulls_and_repeats(spark):
    rows = [(1, 2, "user", "Hi."), (1, 5, "assistant", "Hello."), (1, 5, "assistant", "Hello."), (2, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    one, two = sorted(repair_conversations(df).collect())
    assert (one.gaps, one.duplicate, one.illegal, one.audit, one.cost) == (2, 1, 1, "KKD", 2)
    assert (two.gaps, two.blank, two.audit, two.cost) == (0, 1, "D", 2)
    assert repair_conversations(df.limit(0)).count() == 0
