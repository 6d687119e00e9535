"""Repaired conversations against plain searches.  All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from cardwatch.llm import turn_repair


def plain_repair(turns):
    """(cost, audit) by keeping the best whole audit of every state."""
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    best = {0: (0, "")}

    def with_inserted(ways):
        for _ in range(2):
            for (at, role), to in after.items():
                if at in ways and role != "s":
                    new = (ways[at][0] + 2, ways[at][1] + "I")
                    ways[to] = min(ways.get(to, new), new)
        return ways

    for t in turns:
        new = {}
        for at, (cost, audit) in with_inserted(dict(best)).items():
            options = [(3, "D", at)]
            if t != "-":
                options += [(t.isupper(), "K", after.get((at, t.lower())))]
                options += [(2 + t.isupper(), "R", after.get((at, role))) for role in "ua"]
            for extra, edit, to in options:
                if to is not None:
                    way = (cost + extra, audit + edit)
                    new[to] = min(new.get(to, way), way)
        best = new
    ended = with_inserted(best)
    return min(ended[s] for s in (0, 3) if s in ended)


def searched(turns):
    """(cost, audit) over all ways to edit, with up to two insertions anywhere."""
    gaps = [""] + ["u", "a", "ua", "au"]
    found = []
    for edits in product(*[("D",) if t == "-" else ("D", "K", "u", "a") for t in turns]):
        for inserts in product(gaps, repeat=len(turns) + 1):
            roles, cost, audit = "", 0, ""
            for t, edit, new in zip([*turns, ""], [*edits, ""], inserts, strict=True):
                roles, cost, audit = roles + new, cost + 2 * len(new), audit + "I" * len(new)
                if edit:
                    roles += {"D": "", "K": t.lower()}.get(edit, edit)
                    cost += {"D": 3, "K": 0}.get(edit, 2) + (t.isupper() and edit != "D")
                    audit += edit if edit in "DK" else "R"
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, audit))
    return min(found)


def cost_of(turns, audit):
    own = iter(turns)
    return sum(2 if e == "I" else {"D": 3, "K": 0, "R": 2}[e] + (next(own).isupper() and e != "D") for e in audit)


def test_short_conversations_equal_a_full_search():
    for n in range(4):
        for turns in product("suaxSUAX-" if n < 3 else "sxA", repeat=n):
            audit = turn_repair.repaired("".join(turns)).translate(turn_repair.AUDIT)
            assert (cost_of(turns, audit), audit) == searched(turns), turns


def test_long_conversations_and_blocks_equal_the_plain_repair():
    rng = random.Random(2)
    for _ in range(400):
        turns = "".join(rng.choice("suaUAx-uaua") for _ in range(rng.randint(1, 60)))
        expected = plain_repair(turns)
        whole = turn_repair.repaired(turns)
        assert (cost_of(turns, whole.translate(turn_repair.AUDIT)), whole.translate(turn_repair.AUDIT)) == expected
        cuts = sorted({0, len(turns), *(rng.randint(0, len(turns)) for _ in range(4))})
        blocks = [turns[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        states = turn_repair.states_between([[turn_repair.forward(b, s) for s in turn_repair.STATES] for b in blocks])
        parts = [turn_repair.edits(b, x, y) for b, x, y in zip(blocks, states, states[1:], strict=False)]
        assert "".join(parts) + turn_repair.ENDING[states[-1]] == whole


def plain_summary(rows):
    rows = sorted(((t, r or " ", x or (" " if x is None else "")) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, signs, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.strip(" \t\n\r\v\f")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        sign = role[0] if role[0] in "sua" else "x"
        signs += "-" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
        if fault:
            faults[fault] += 1
    cost, audit = plain_repair(signs)
    lines, own = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(own)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if lines and lines[-1].startswith("user") else "user"
            lines.append(f"{role}:{text}")
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_summaries_of_odd_conversations(spark, monkeypatch):
    rng = random.Random(8)
    texts = [None, "", " \n", "Yes.", "No!", "Well", "Is it?  ", "é", "so .\t"]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice([None, "system", "user", "user", "assistant", "tool"]), rng.choice(texts), "x")
            for c in range(40) for _ in range(rng.randint(1, 14))]
    rows += [(99, t, "user" if t % 2 == 0 else "assistant", f"Line {t % 150}.", "x") for t in range(400)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    expected = {c: plain_summary([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    for bits in (12, 3):
        monkeypatch.setattr(turn_repair, "BLOCK_BITS", bits)
        got = {r[0]: tuple(r)[1:] for r in turn_repair.summaries(turn_repair.repair(df)).collect()}
        assert got == expected
    assert turn_repair.summaries(turn_repair.repair(df.limit(0))).count() == 0
