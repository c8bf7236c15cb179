"""Repair of conversations, so that turns alternate and none is blank, repeated or lost.

The cheapest edits follow from least costs to the end of the conversation, computed
backwards over its rows (Viterbi). A conversation is cut into pieces that do this in
parallel. Each piece starts from guessed costs after its last row. Then every piece
compares the guess with what the next piece found, and goes back once more with the
new costs until they differ from its old ones by a constant only: from there on
all choices stay the same. This is repeated until no piece changes the one before.
With these costs, a walk forwards picks the edits, the smallest letter first.

A conversation may have one optional system turn, followed by pairs of a user and an
assistant turn, or nothing at all.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tallyloom.session import checkpointed

PIECE = 4096  # rows of a conversation that one task goes through at once
SPACES = " \t\n\x0b\x0c\r"

# What was last in the repaired conversation: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
MISSING = (USER, USER, ASSISTANT, USER)  # the turn that may be put in after each state
ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
AT_END = (0, 2 * INSERT, INSERT, 0)  # least costs after the last row

# A row is a letter: its role's initial (x: any other), upper case if its text is cut off.
BLANK, REPEATED = ".", ","


@cache
def _options(row: str, after: tuple[int, ...]) -> list[list[tuple[str, int, int]]]:
    """Per state, all (edit, next state, least cost from here on)."""

    def of(state: int) -> list[tuple[str, int, int]]:
        found = [("D", state, DELETE + after[state])]
        if row not in (BLANK, REPEATED):
            extra = TRUNCATED if row.isupper() else 0
            kept = KEPT.get((state, row.lower()))
            if kept is not None:
                found.append(("K", kept, extra + after[kept]))
            found.append(("R", MISSING[state], REROLE + extra + after[MISSING[state]]))
        return found

    options = [of(state) for state in range(4)]
    own = [min(cost for *_, cost in found) for found in options]
    for state, found in enumerate(options):
        then = MISSING[state]
        found.append(("I", then, min(INSERT + own[then], 2 * INSERT + own[MISSING[then]])))
    return [sorted(found) for found in options]


@cache
def costs_before(row: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs before a row in each state, less the smallest of them."""
    costs = [min(cost for *_, cost in found) for found in _options(row, after)]
    return tuple(c - min(costs) for c in costs)


@cache
def edits_at(row: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The least of the cheapest edits up to and including a row, and the next state."""
    edits = ""
    while edits[-1:] in ("", "I"):
        options = _options(row, after)[state]
        least = min(cost for *_, cost in options)
        edit, state = next((edit, then) for edit, then, cost in options if cost == least)
        edits += edit
    return edits, state


@F.pandas_udf(ArrayType(IntegerType()))
def _go_back(rows: pd.Series, guessed: pd.Series, known: pd.Series, begins: pd.Series) -> pd.Series:
    """Costs before each piece for the ``known`` costs after it, given those for
    the ``guessed`` ones (null: not computed yet)."""
    found = []
    for letters, old, new, old_begin in zip(rows, guessed, known, begins, strict=True):
        old, new = None if old_begin is None else tuple(old), tuple(new)
        for row in reversed(letters):
            if old == new:
                break
            old, new = old and costs_before(row, old), costs_before(row, new)
        found.append(list(old_begin if old == new else new))
    return pd.Series(found)


def _with_order(rows: DataFrame) -> DataFrame:
    """The columns in use, nulls as one space, and what orders rows of one turn."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return rows.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("head"), F.md5(text).alias("mark"), text.alias("text"))


ORDER = ["conv_id", "turn", "role", "head", "mark"]  # ascending, nulls first


def _pieces(rows: DataFrame) -> DataFrame:
    """Runs of up to PIECE rows of a conversation: ``letters`` for its rows, the
    place of its first row (``start``) and of the next piece (``next``)."""
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), letter).otherwise(F.upper(letter))
    # Equal rows are counted first, so that many copies of one turn spread over tasks.
    equal = rows.withColumn("letter", letter).groupBy("conv_id", "turn", "role", "head", "mark", "letter").count()
    copies = equal.withColumn("copy", F.explode(F.sequence(F.lit(1), "count"))).drop("count")
    placed = checkpointed(copies.repartitionByRange(*ORDER, "copy").sortWithinPartitions(*ORDER, "copy").withColumn("at", F.monotonically_increasing_id()))
    seen_first = placed.groupBy("conv_id", "role", "mark").agg(F.min("at").alias("at")).withColumn("new", F.lit(True))
    letter = F.when((F.col("letter") != BLANK) & F.col("new").isNull(), REPEATED).otherwise(F.col("letter"))
    marked = placed.join(seen_first.select("at", "new"), "at", "left").withColumn("letter", letter)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda r: r.letter)
    first = F.min_by(F.struct("turn", "role", "head", "mark"), "at").alias("first")
    pieces = checkpointed(marked.groupBy("conv_id", F.expr(f"at div {PIECE}")).agg(
        F.min("at").alias("start"), first, F.array_join(in_order, "").alias("letters")).select("conv_id", "start", "first.*", "letters"))
    following = F.lead("start").over(Window.partitionBy("conv_id").orderBy("start"))
    return pieces.join(pieces.select("conv_id", "start").select("start", following.alias("next")), "start")


def _with_costs(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ends``, the least costs after their last rows."""
    guess, none = F.array(*map(F.lit, AT_END)), F.lit(None).cast("array<int>")
    state = checkpointed(pieces.withColumn("ends", guess).withColumn("begins", _go_back("letters", guess, guess, none)))
    moved = True
    while moved:
        following = state.select(F.col("start").alias("next"), F.col("begins").alias("known"))
        known = state.join(following, "next", "left").withColumn("known", F.coalesce("known", "ends"))
        again = known.withColumn("found", _go_back("letters", "ends", "known", "begins"))
        state = checkpointed(again.select(*pieces.columns, F.col("known").alias("ends"), F.col("found").alias("begins"), (F.col("found") != F.col("begins")).alias("moved")))
        moved = not state.where("moved").isEmpty()
    return state.drop("begins", "moved")


FAULTS = {BLANK: "blank", REPEATED: "duplicate"}
LOG = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]


def repair_conversations(rows: DataFrame) -> DataFrame:
    """A log of edits that repair all conversations: ``conv_id``, ``turn``, ``role``,
    ``text``, ``fault`` (blank, duplicate, truncated or null), ``edit`` and ``new_role``.

    ``rows`` has the first four columns; others are ignored. A conversation's rows
    count by turn, nulls first, and within a turn by role and text. ``edit`` is K for
    a row that stays, R for one that gets another role, D for one that goes, and I for
    an empty turn put in, which has no turn, role or text of its own. A null role or
    text counts as one space, and rows with a null ``conv_id`` are one conversation.

    Each conversation lies in one partition of the result, in order. Its texts pass
    through one task as a stream.
    """
    named = _with_order(rows)
    pieces = _with_costs(_pieces(named)).withColumnRenamed("start", "at").drop("next")
    both = named.unionByName(pieces, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*ORDER, F.asc_nulls_last("at"))
    types = {f.name: f.dataType.simpleString() for f in named.schema}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in LOG)
    columns = ["conv_id", "turn", "role", "text", "letters", "ends"]

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, ahead = None, NOTHING, deque()
        kinds: list[pa.DataType] = []

        def ending() -> Iterator[tuple]:
            last = state
            while AT_END[last]:
                last = MISSING[last]
                yield (now[0], None, None, None, None, "I", ROLE[last])

        for batch in batches:
            kinds = [batch.schema.field(c).type if c in ("conv_id", "turn") else pa.string() for c in LOG]
            out: list[tuple] = []
            for conv_id, turn, role, text, letters, ends in zip(*[batch.column(batch.schema.get_field_index(c)).to_pylist() for c in columns], strict=True):
                if now != (conv_id,):
                    if now:
                        out += ending()
                    now, state = (conv_id,), NOTHING
                if letters is not None:
                    after, found = tuple(ends), []
                    for letter in reversed(letters):
                        found.append((letter, after))
                        after = costs_before(letter, after)
                    ahead.extend(reversed(found))
                    continue
                letter, after = ahead.popleft()
                edits, then = edits_at(letter, after, state)
                for _ in edits[1:]:
                    state = MISSING[state]
                    out.append((conv_id, None, None, None, None, "I", ROLE[state]))
                fault = FAULTS.get(letter) or ("truncated" if letter.isupper() else None)
                new_role = {"K": role, "R": ROLE.get(then)}.get(edits[-1])
                out.append((conv_id, turn, role, text, fault, edits[-1], new_role))
                state = then
            yield _batch(out, LOG, kinds)
        if now:
            yield _batch(list(ending()), LOG, kinds)

    return both.select(*columns).mapInArrow(apply, schema)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string", "repaired_sha256": "string"}


class _Report:
    """What one conversation's log adds up to."""

    def __init__(self) -> None:
        self.turns: list[int] = []  # first, last
        self.distinct = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit: list[str] = []
        self.before: str | None = None
        self.sha, self.empty = hashlib.sha256(), True

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and self.turns[1:] != [turn]:
                self.turns, self.distinct = [*self.turns[:1], turn] if self.turns else [turn, turn], self.distinct + 1
            if self.before is not None:
                self.illegal += self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        if edit != "D":
            self.sha.update(f"{'' if self.empty else chr(10)}{new_role}:{text or ''}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.sha.hexdigest()


def conversation_reports(log: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: ``gaps`` (turn numbers
    missing between the first and the last), rows by fault, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and letters (``audit``) of its
    edits, and ``repaired_sha256`` of the repaired turns as lines ``role:text``.

    ``log`` must come straight from that function: the digest grows as rows pass by,
    and rows written and read again may have another order.
    """
    kind = log.schema["conv_id"].dataType.simpleString()

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, current, kinds = None, _Report(), []
        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            done = []
            for conv_id, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if now != (conv_id,):
                    if now:
                        done.append((*now, *current.row()))
                    now, current = (conv_id,), _Report()
                current.add(*row)
            yield _batch(done, ["conv_id", *REPORT], kinds)
        if now:
            yield _batch([(*now, *current.row())], ["conv_id", *REPORT], kinds)

    return log.select(*LOG).mapInArrow(report, f"conv_id {kind}, " + ", ".join(f"{c} {t}" for c, t in REPORT.items()))
