"""Conversation repair against a search through all ways to repair a conversation."""

import hashlib
import heapq
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from airspace.llm import conversation_repair, queries
from airspace.llm.conversation_repair import compress

SPACE = " \t\n\x0b\f\r"


def damaged(rows):
    """The turns of every conversation after the damage, in order."""
    out = defaultdict(list)
    for conv_id, turn, role, text in rows:
        role, text = role if role is not None else " ", text if text is not None else " "
        damage = zlib.crc32(f"{conv_id}:{' ' if turn is None else turn}".encode()) % 20
        text = "" if damage == 1 else re.sub("[.!?]", "", text) if damage == 2 else text
        out[conv_id] += [(turn, "user" if damage == 4 else role, text)] * (0 if damage == 0 else 2 if damage == 3 else 1)
    return {c: sorted(own, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])) for c, own in out.items()}


def repaired(turns, faults):
    """Least cost, first edits in order, and the turns they leave, from all complete repairs of that cost."""
    waiting, found, seen = [(0, "", 0, "", ())], [], set()
    while waiting:
        cost, audit, at, roles, result = heapq.heappop(waiting)
        if found and cost > found[0][0]:
            break
        if (audit, at, roles) in seen or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        seen.add((audit, at, roles))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit, result))
        if not audit.endswith("III"):
            for role in ("user", "assistant"):
                heapq.heappush(waiting, (cost + 2, audit + "I", at, roles + role[0], (*result, f"{role}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, roles, result))
            if faults[at] not in ("blank", "duplicate"):
                flaw = faults[at] == "truncated"
                heapq.heappush(waiting, (cost + flaw, audit + "K", at + 1, roles + (role[:1] or " "), (*result, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + flaw + 2, audit + "R", at + 1, roles + other[0], (*result, f"{other}:{text}")))
    return min(found, key=lambda x: x[1])


def report(turns):
    faults = []
    for k, (_, role, text) in enumerate(turns):
        is_copy = (role, text) in [t[1:] for t in turns[:k]]
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if is_copy else "truncated" if end not in ".!?" else None)
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, result = repaired(turns, faults)
    digest = hashlib.sha256("\n".join(result).encode()).hexdigest()
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, digest


def invented_conversations(seed=3, count=150):
    """Made-up chat turns for the test, with missing values, unknown roles and repeated turns."""
    draw = random.Random(seed)
    rows = []
    for conv_id in range(count):
        for turn in range(draw.randint(1, 5)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = draw.choice(["Why is that?", "Because.", "It goes on", "Fine! \n", " \t", "", None, "日本。", f"Turn {turn}."])
            rows.append((conv_id, draw.choice([turn, turn, turn, 2 * turn, None]), role, text))
    return rows + rows[:9]


def found_for(spark, folder, rows):
    spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").write.parquet(f"{folder}/conversations.parquet")
    found = queries.repaired_conversations(spark, str(folder)).collect()
    assert len(found) == len({r.conv_id for r in found})
    return {r.conv_id: tuple(r)[1:] for r in found}


def test_repairs_are_the_cheapest_of_all(spark, tmp_path):
    rows = invented_conversations()
    expected = {c: report(turns) for c, turns in damaged(rows).items()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found_for(spark, tmp_path, rows) == {r[0]: expected.get(r[0], nothing) for r in rows}


def test_a_conversation_over_many_sections_is_repaired_as_one(spark, tmp_path, monkeypatch):
    draw = random.Random(1)
    long = [(1, turn, draw.choice(["user", "assistant"]), draw.choice([f"Turn {turn}.", f"Turn {turn}", "Again."])) for turn in range(700)]
    rows = long + [r for r in invented_conversations(count=12) if r[0] != 1]
    whole = found_for(spark, tmp_path / "whole", rows)
    monkeypatch.setattr(conversation_repair, "_SECTION_BITS", 2)
    assert found_for(spark, tmp_path / "cut", rows) == whole
    assert len(whole[1][6]) > 600


def test_no_conversations(spark, tmp_path):
    assert found_for(spark, tmp_path, []) == {}


@pytest.mark.parametrize("length", [0, 1, 7, 400])
def test_a_grammar_spells_its_sequences(length):
    draw = np.random.default_rng(length)
    symbols = np.concatenate([draw.choice([-1, 0, 0, 0, 1, 2], size=length), np.tile([0, 1], length)])
    left, rules = compress(symbols, 3)

    def spell(symbol):
        return [symbol] if symbol < 3 else [x for part in rules[symbol - 3] for x in spell(part)]

    assert [x for s in left.tolist() for x in spell(s)] == symbols.tolist()
    assert length < 400 or len(left) < len(symbols) / 4
