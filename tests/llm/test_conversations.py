"""Conversations here are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from marquee.llm import conversations
from marquee.llm.conversations import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit int, same string"
BLANK = " \t\n\x0b\x0c\r"


def expected(rows):
    """Gaps, faults, cost and edits of one conversation, by trying every edit."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.rstrip(BLANK)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, roles, inserted):
        """Least cost and edits from row ``i`` on, after the given last role; ``roles`` is '' at the beginning."""
        due = "a" if roles == "u" else "u"
        ways = []
        if inserted < 2:
            cost, edits, texts = best(i, due, inserted + 1)
            ways.append((cost + 5, "I" + edits, ({"u": "user:", "a": "assistant:"}[due], *texts)))
        if i == len(rows):
            if roles in ("", "a"):
                ways.append((0, "", ()))
            return min(ways, key=lambda w: w[:2], default=(10 ** 6, "", ()))
        _, role, text = rows[i]
        cost, edits, texts = best(i + 1, roles, 0)
        ways.append((cost + 2, "D" + edits, texts))
        if faults[i] not in ("blank", "duplicate"):
            extra = 5 if faults[i] else 0
            cost, edits, texts = best(i + 1, due, 0)
            ways.append((cost + 1 + extra, "R" + edits, ({"u": "user:", "a": "assistant:"}[due] + text, *texts)))
            if role[:1] == due or (role[:1] == "s" and roles == ""):
                cost, edits, texts = best(i + 1, role[:1], 0)
                ways.append((cost + extra, "K" + edits, (f"{role}:{text}", *texts)))
        return min(ways, key=lambda w: w[:2])

    cost, edits, texts = best(0, "", 0)
    turns = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(texts).encode()).hexdigest())


@pytest.mark.parametrize("chunk_rows", [3, 1 << 16])
def test_matches_trying_every_edit(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(conversations, "CHUNK_ROWS", chunk_rows)
    rng = random.Random(chunk_rows)
    made = {}
    for conv in [None, *range(120)]:
        roles = ["system", *["user", "assistant"] * 8][rng.randrange(2):rng.randrange(2, 14)]
        rows = []
        for turn, role in enumerate(roles):
            role = rng.choice([role] * 6 + ["user", "assistant", "system", "tool", None, ""])
            text = rng.choice([f"Text {turn}."] * 5 + ["Same!", "cut off", f"cut {turn}\t", "", " \n", None, "Ünd?\r\n"])
            if rng.random() < 0.9:
                rows.append((rng.choice([turn] * 15 + [None]), role, text))
        # Rows alike in turn and role would have no order of their own here.
        made[conv] = list({(t, r or ""): (t, r, x) for t, r, x in rows}.values())
    table = [(conv, *row, 1, "x") for conv, rows in made.items() for row in rows]
    table += [row for row in table if row[0] is not None and row[0] % 7 == 0]
    rng.shuffle(table)
    for conv in range(0, 120, 7):
        made[conv] = made[conv] * 2
    steps = repair_conversations(spark.createDataFrame(table, SCHEMA).repartition(4))
    got = {r[0]: tuple(r[1:]) for r in summarise_repairs(steps).collect()}
    assert got == {conv: expected(rows) for conv, rows in made.items() if rows}


def test_steps_show_what_was_done(spark):
    rows = [(1, 0, "user", "Hello?"), (1, 1, "user", "Hi there."), (1, 2, "user", "Thanks!"), (1, 3, "user", "Thanks!")]
    steps = repair_conversations(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()
    assert [(r.turn, r.was, r.role, r.edit, r.fault) for r in steps] == [
        (0, "user", "user", "D", None), (1, "user", "user", "K", None), (2, "user", "assistant", "R", None), (3, "user", "user", "D", "duplicate")]


def test_empty_table(spark):
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
