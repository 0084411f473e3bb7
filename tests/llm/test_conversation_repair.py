"""Audits and repairs against a plain search over all edits; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import groupby

import numpy as np

from lakeforge.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, audit int, name string"
BLANKS = " \t\n\x0b\x0c\r"


def plain_search(marks: str) -> tuple[int, str]:
    """Lowest (cost, audit), from the last turn backwards."""
    @cache
    def rest(at: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(marks) and last in ("", "a") else []
        fitting = "a" if last == "u" else "u"
        if inserted < 3:
            cost, edits = rest(at, fitting, inserted + 1)
            ways.append((cost + 3, "I" + edits))
        if at < len(marks):
            cost, edits = rest(at + 1, last, 0)
            ways.append((cost + 4, "D" + edits))
            mark = marks[at]
            if mark not in "!=":
                extra, role = 3 * mark.isupper(), mark.lower()
                if role == fitting or (role == "s" and last == ""):
                    cost, edits = rest(at + 1, role, 0)
                    ways.append((cost + extra, "K" + edits))
                cost, edits = rest(at + 1, fitting, 0)
                ways.append((cost + 3 + extra, "R" + edits))
        return min(ways, default=(10**9, ""))
    return rest(0, "", 0)


def test_cheapest_audits():
    draw = np.random.default_rng(0)
    for _ in range(3000):
        marks = "".join(draw.choice(list("uauauasxUASX!="), draw.integers(0, 14)))
        assert R.cheapest_repair(marks) == plain_search(marks), marks
    for marks in ("u" * 150, "a" * 151, "ux" * 60 + "!" * 30, "s" * 100):
        assert R.cheapest_repair(marks) == plain_search(marks)


def test_colliding_hashes_are_checked(monkeypatch):
    monkeypatch.setattr(R, "PRIME", 3)
    draw = np.random.default_rng(1)
    for _ in range(500):
        marks = "".join(draw.choice(list("uuaaxU="), 12))
        assert R.cheapest_repair(marks) == plain_search(marks)


def expected_rows(rows: list[tuple], listed: set[int]) -> set[tuple]:
    order = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], hashlib.md5(r[3].encode()).hexdigest())
    rows = sorted(((c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c is not None), key=order)
    out = {}
    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        turns, seen, marks = list(turns), set(), ""
        for _, _, role, text in turns:
            letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
            visible = text.rstrip(BLANKS)
            marks += "!" if not visible else "=" if (role, text) in seen else letter if visible[-1] in ".!?" else letter.upper()
            seen.add((role, text))
        numbers = [t for _, t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum((a[2][:1] + b[2][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit = plain_search(marks)
        lines, left = [], iter(turns)
        for edit in audit:
            fitting = "assistant" if lines and lines[-1][0] == "u" else "user"
            if edit == "I":
                lines.append(f"{fitting}:")
                continue
            _, _, role, text = next(left)
            if edit != "D":
                lines.append(f"{fitting if edit == 'R' else role}:{text}")
        out[conv_id] = (gaps, marks.count("!"), marks.count("="), sum(map(str.isupper, marks)), illegal, cost, audit,
                        hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return {(c, *out.get(c, (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()))) for c in listed}


def test_report_of_odd_conversations(spark):
    draw = np.random.default_rng(2)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, ""], ["Hello.", "Yes!", "cut off", "", None, " \t", "ok.\n", "Why?", "é。"]
    pick = lambda values: values[draw.integers(len(values))]
    rows = [(c, None if draw.random() < 0.1 else int(draw.integers(0, 9)), pick(roles), pick(texts)) for c in range(80) for _ in range(draw.integers(1, 12))]
    rows += [(100, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(150)]  # longer than the others
    rows += [(None, 1, "user", "lost"), (101, None, None, None)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    listed = {c for c, *_ in rows if c is not None} | {102}
    got = R.repair_report(frame, spark.createDataFrame([(c,) for c in [*listed, 1, None]], "conv_id long")).collect()
    assert len(got) == len(listed)
    assert {tuple(r) for r in got} == expected_rows(rows, listed)


def test_no_conversations(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert R.repair_report(frame, frame).count() == 0
    assert R.repair_conversations(frame, R.audit_conversations(frame)).count() == 0
