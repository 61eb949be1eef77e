"""Repair the structure of conversations at the least cost, by dynamic programming over a shared grammar.

A repaired conversation has an optional system turn and then user and assistant turns in alternation. Turns
may be kept, given another role, deleted or inserted. What an edit may lead to depends only on the role before,
so every turn is a small matrix of the cheapest ways from each state to each other one, with the edits spelled
out, and a sequence of turns is the min-plus product of its turns' matrices.

Conversations are much alike. Re-Pair replaces the most frequent pair of neighbouring symbols by a new one, over
and over and in all conversations at once, and the matrix of such a rule is computed once from those of its two
parts. Edits are ropes, which share the parts' letters instead of copying them.

Turns are put in one global order and cut into sections of limited size, so a conversation of any length is
spread over many tasks. What joins its sections are their matrices alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspace.sources.tables import run_dir

SPACE = " \t\n\x0b\f\r"
RETITLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_SECTION_BITS = 14
_LEAST_USES = 4

#: Where a turn leads, by the first letter of its role: 0 start, 1 after system, 2 after user, 3 after assistant.
_STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_COMPLETE = (0, 3)
_STATES = range(4)
_INITIALS = "sua "  # any other role counts as the last
_LEGAL = np.zeros((4, 4), dtype=bool)
_LEGAL[[0, 1, 2], [1, 2, 1]] = True
_SOUND, _CUT_SHORT, _WORTHLESS = range(3)

#: A text, or two ropes one after the other.
Rope = str | tuple["Rope", "Rope"]
#: From a state to a state: the least cost, and the edits that take it.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += (part[1], part[0])


def _cheaper(a: tuple[int, Rope], b: tuple[int, Rope]) -> bool:
    """Lower cost, then the first edits in order of code point.

    Every matrix ends with the edit of a turn, not with an insertion, so that none of two texts begins the other,
    and the order of two texts stays the same whatever follows them.
    """
    if a[0] != b[0]:
        return a[0] < b[0]
    return next((x < y for x, y in zip(letters(a[1]), letters(b[1])) if x != y), False)


def _best(entries: Iterable[tuple[tuple[int, int], tuple[int, Rope]]]) -> Matrix:
    out: Matrix = {}
    for way, entry in entries:
        if way not in out or _cheaper(entry, out[way]):
            out[way] = entry
    return out


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest ways through two matrices."""
    return _best(
        ((p, q), (cost + second[k, q][0], (edits, second[k, q][1])))
        for (p, k), (cost, edits) in first.items()
        for q in _STATES
        if (k, q) in second
    )


_STAY: Matrix = {(p, p): (0, "") for p in _STATES}
_ONE_MORE: Matrix = {(p, q): (INSERT, "I") for (p, initial), q in _STEPS.items() if initial != "s"}
#: Any useful number of insertions; three lead everywhere.
_INSERTIONS = reduce(lambda m, _: _best([*_STAY.items(), *product(m, _ONE_MORE).items()]), range(3), _STAY)


def turn_matrix(initial: str, state: int) -> Matrix:
    """Insertions before a turn, then its own edit."""
    ways = [((p, p), (DELETE, "D")) for p in _STATES]
    if state != _WORTHLESS:
        flaw = TRUNCATED if state == _CUT_SHORT else 0
        ways += [((p, q), (flaw, "K")) for (p, own), q in _STEPS.items() if own == initial]
        ways += [((p, q), (flaw + RETITLE, "R")) for (p, own), q in _STEPS.items() if own != "s"]
    return product(_INSERTIONS, _best(ways))


#: Symbols of single turns: three states for each initial.
_TURNS = [turn_matrix(initial, state) for initial in _INITIALS for state in range(3)]


def compress(symbols: np.ndarray, terminals: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair over all sequences at once, which -1 keeps apart: what is left, and the pair of each new symbol."""
    rules: list[tuple[int, int]] = []
    base = terminals + len(symbols)  # above any symbol
    while True:
        pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * base + symbols[1:], -1)
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if counts.max(initial=0) < _LEAST_USES:
            return symbols, rules
        pair = int(found[counts.argmax()])
        at = np.flatnonzero(pairs == pair)
        if pair // base == pair % base:  # of neighbours in a row of equal symbols, every second one
            begins = np.append(True, np.diff(at) > 1)
            at = at[(at - at[begins][np.cumsum(begins) - 1]) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = terminals + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append(divmod(pair, base))


def _evaluate(turns: pa.Table) -> pa.Table:
    """One row for each conversation's turns in a section: its matrix, and illegal neighbours."""
    turns = turns.sort_by("place")
    owner, initial, state = (turns[x].to_numpy() for x in ("conv_id", "initial", "state"))
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    ends = np.append(starts[1:], len(owner))
    symbols, rules = compress(np.insert(initial.astype(np.int64) * 3 + state, starts, -1), len(_TURNS))
    matrices = list(_TURNS)
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    known: dict[bytes, tuple[list, list, list]] = {}
    out = []
    for own in np.split(symbols, np.flatnonzero(symbols < 0))[1:]:
        if (key := own.tobytes()) not in known:
            ways = reduce(product, [matrices[s] for s in own[1:].tolist()])
            texts = ["".join(letters(ways[p, q][1])) if (p, q) in ways else None for p in _STATES for q in _STATES]
            order = {text: n for n, text in enumerate(sorted({t for t in texts if t is not None}))}
            costs = [ways[p, q][0] if (p, q) in ways else None for p in _STATES for q in _STATES]
            known[key] = costs, [order.get(t) for t in texts], texts
        out.append(known[key])
    illegal = np.append(0, np.cumsum(~_LEGAL[initial[:-1], initial[1:]]))
    costs, orders, edits = zip(*out)
    return pa.table({
        "conv_id": owner[starts],
        "section": pa.array(np.full(len(starts), turns["section"][0].as_py())),
        "illegal": illegal[ends - 1] - illegal[starts],
        "first": initial[starts].astype(np.int32),
        "last": initial[ends - 1].astype(np.int32),
        "costs": pa.array(costs, pa.list_(pa.int64())),
        "orders": pa.array(orders, pa.list_(pa.int32())),
        "edits": pa.array(edits, pa.list_(pa.string())),
    })


def _choose(sections: list[dict]) -> Iterator[tuple]:
    """The cheapest way through a conversation's sections, whose edits stand for themselves by their order."""
    ways: Matrix = {(0, 0): (0, "")}
    for own in sections:
        ways = product(ways, {divmod(at, 4): (cost, chr(own["orders"][at])) for at, cost in enumerate(own["costs"]) if cost is not None})
    ways = product(ways, _INSERTIONS)
    cost, edits = next(iter(_best(((0, 0), ways[0, q]) for q in _COMPLETE if (0, q) in ways).values()))
    chosen, state = list(letters(edits)), 0
    for number, own in enumerate(sections):
        following = next(q for q in _STATES if own["orders"][4 * state + q] == ord(chosen[number]))
        is_last = number == len(sections) - 1
        illegal = own["illegal"] + (number > 0 and not _LEGAL[sections[number - 1]["last"], own["first"]])
        yield own["conv_id"], own["section"], state, 4 * state + following, len(chosen) - len(sections) if is_last else 0, cost if is_last else 0, illegal
        state = following


_CHOICE = {"conv_id": pa.int64(), "section": pa.int64(), "state": pa.int32(), "way": pa.int32(), "closing": pa.int32(), "cost": pa.int64(), "illegal": pa.int64()}


def _choose_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sections come in order, all those of a conversation one after the other."""
    held: list[dict] = []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if held and held[0]["conv_id"] != row["conv_id"]:
                out += _choose(held)
                held = []
            held.append(row)
        yield _batch(out, _CHOICE)
    yield _batch(list(_choose(held)) if held else [], _CHOICE)


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * len(kinds), kinds.values())], names=list(kinds))


_REPAIRED = {"conv_id": pa.int64(), "section": pa.int64(), "position": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after their edits, which come before the turns of their section."""
    edits, state, position = iter(()), 0, 0
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["edits"] is not None:  # one group for each turn, the last one with what is added at the end
                edits, state, position = re.finditer("I*[KRD](?:I+$)?", row["edits"]), row["state"], 0
                continue
            for edit in next(edits).group():
                position += 1
                if edit != "D":
                    role = row["role"] if edit == "K" else "assistant" if state == 2 else "user"
                    state = _STEPS[state, role[0]]
                    out.append((row["conv_id"], row["section"], position, edit, role, "" if edit == "I" else row["text"]))
        yield _batch(out, _REPAIRED)


class Repaired(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` one for each turn after the repair."""

    report: DataFrame
    turns: DataFrame


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repair_conversations(turns: DataFrame) -> Repaired:
    """Give every conversation of ``conv_id, turn, role, text`` a complete structure at the least cost.

    Turns are taken in order of ``turn``, null first, then of role and text. One is blank if it has no
    character but white space, a duplicate if its role and text stood earlier in the conversation, and
    truncated if it does not end in a full stop, question or exclamation mark; the first that applies counts.
    Deleting a turn costs 3, and is all that can be done with blank ones and duplicates. Another role or an
    inserted, empty turn costs 2, and a truncated turn that stays 1. Of equally cheap edits, written as D, I, K
    (keep) and R (role), the first in order of code point are made.

    ``report`` has ``conv_id, gaps`` (numbers missing between the first and last turn), ``blank, duplicate,
    truncated, illegal`` (neighbours that may not follow each other), ``cost`` and ``audit``, the edits in order.
    ``turns`` has ``conv_id, section, position, edit, role, text``, in order of section and position. Null roles
    and texts count as empty. Turns without a conversation take no part.
    """
    folder = run_dir(turns.sparkSession, "conversation_repair")
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text"))
    )
    # The last key spreads even equal turns over several ranges.
    order = ["conv_id", "turn", "role", F.xxhash64("text"), F.monotonically_increasing_id()]
    placed = turns.repartitionByRange(*order).sortWithinPartitions("conv_id", "turn", "role", "text")
    placed = _stored(placed.withColumn("place", F.monotonically_increasing_id()), f"{folder}/turns")

    first = placed.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    end, letter = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)), F.substring("role", 1, 1)
    known = placed.select(
        "conv_id", "turn", "place", F.shiftright("place", _SECTION_BITS).alias("section"), end.alias("end"),
        F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3).alias("initial"),
    )
    fault = F.when(F.col("end") == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("end").isin(*".?!"), "truncated")
    judged = _stored(known.join(first, "place", "left").withColumn("fault", fault).drop("end", "is_first"), f"{folder}/judged")
    state = F.when(F.col("fault") == "truncated", _CUT_SHORT).when(F.col("fault").isNotNull(), _WORTHLESS).otherwise(_SOUND)

    matrices = judged.select("conv_id", "section", "place", "initial", state.alias("state")).groupBy("section").applyInArrow(
        _evaluate, "conv_id long, section long, illegal long, first int, last int, costs array<long>, orders array<int>, edits array<string>"
    )
    matrices = _stored(matrices, f"{folder}/matrices")
    chosen = matrices.drop("edits").repartition("conv_id").sortWithinPartitions("conv_id", "section").mapInArrow(
        _choose_all, "conv_id long, section long, state int, way int, closing int, cost long, illegal long"
    )
    edits = F.concat(F.get("edits", "way"), F.repeat(F.lit("I"), F.col("closing")))
    chosen = matrices.select("conv_id", "section", "edits").join(chosen, ["conv_id", "section"]).withColumn("edits", edits)
    chosen = _stored(chosen.drop("way", "closing"), f"{folder}/edits")

    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")),
    )
    in_order = F.array_sort(F.collect_list(F.struct("section", "edits")))
    repairs = chosen.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(in_order["edits"], "").alias("audit"))

    with_turns = chosen.select("conv_id", "section", "state", "edits").unionByName(
        placed.select("conv_id", F.shiftright("place", _SECTION_BITS).alias("section"), "place", "role", "text"), allowMissingColumns=True
    )
    repaired = with_turns.repartition("section").sortWithinPartitions("section", "conv_id", "place").mapInArrow(  # edits have no place and come first
        _apply, "conv_id long, section long, position long, edit string, role string, text string"
    )
    return Repaired(counts.join(repairs, "conv_id"), repaired)
