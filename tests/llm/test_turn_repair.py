"""Repairs of made-up conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import random

from wardbook.llm.turn_repair import repair, repair_reports, repair_turns

WHITE = " \t\n\x0b\x0c\r"


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[int | None], str]:
    """(cost, edits) by trying every edit in every state; turns are (role initial, fault)."""
    found = {"": (0, "")}  # the last role made, and the cheapest way there

    def insert(states):
        for _ in range(3):
            for last, (cost, edits) in list(states.items()):
                role = "a" if last == "u" else "u"
                states[role] = min(states.get(role, (cost + 3, edits + "I")), (cost + 3, edits + "I"))
        return states

    for role, fault in turns:
        states: dict = {}
        for last, (cost, edits) in insert(found).items():
            options = [(last, 4, "D")]
            if fault not in ("blank", "duplicate"):
                due, more = "a" if last == "u" else "u", 3 * (fault == "truncated")
                options.append((due, 3 + more, "R"))
                if role == due or role == "s" and last == "":
                    options.append((role, more, "K"))
            for after, price, letter in options:
                way = (cost + price, edits + letter)
                states[after] = min(states.get(after, way), way)
        found = states
    return min(way for last, way in insert(found).items() if last in ("", "a"))


def test_repairs_are_the_cheapest_and_first_in_order():
    chosen = random.Random(1)
    for _ in range(3000):
        turns = [(chosen.choice("suax"), chosen.choice([None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(chosen.randint(0, 6)) for _ in range(chosen.choice([1, 1, 3]))]
        runs = [turn for turn in turns for _ in range(chosen.choice([1, 1, 5]))]
        symbols = "".join(f"{4 * 'suax'.index(r) + [None, 'blank', 'duplicate', 'truncated'].index(f):x}" for r, f in runs)
        assert repair(symbols)[:2] == cheapest(runs), symbols


def expected_report(rows: list[tuple]) -> tuple:
    """Faults, repair and digest of one conversation's (turn, role, text) rows, in plain Python."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, turns, known = set(), [], [t for has, t, _, _ in rows if has]
    for _, _, role, text in rows:
        core = text.strip(WHITE)
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, edits = cheapest([(r if r in ("s", "u", "a") else "x", f) for r, f in turns])
    lines, left = [], iter(rows)
    for edit in edits:
        due = "assistant" if lines and lines[-1][0] == "u" else "user"
        _, _, role, text = (None, None, due, "") if edit == "I" else next(left)
        if edit != "D":
            lines.append(f"{due if edit in 'IR' else role}:{text}")
    count = lambda fault: sum(f == fault for _, f in turns)
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_of_odd_conversations(spark):
    chosen = random.Random(2)
    texts = ["Yes.", "No!", "Why", "  ", None, "Really? \n", "x" * 50_000 + ".", "ok. ", "Ünï 🙂."]
    rows = [(conv, chosen.choice([None, *range(12)]), chosen.choice(["user", "assistant", "assistant", "system", "tool", None]),
             chosen.choice(texts), "a", 1) for conv in [*range(60), None] for _ in range(chosen.randint(1, 9))]
    rows += [(100, turn, "user" if turn % 2 else "assistant", f"Turn {turn % 6000}.", None, None) for turn in range(3, 9000, 2)]
    source = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string, block string, PLACE int")
    repaired = repair_turns(source)
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(repaired).collect()}
    expected: dict = {}
    for conv, turn, role, text, *_ in rows + rows[:3]:
        expected.setdefault(conv, []).append((turn, role, text))
    assert got == {conv: expected_report(own) for conv, own in expected.items()}
    assert repair_reports(repair_turns(source.limit(0))).count() == 0
