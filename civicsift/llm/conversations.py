"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  Rows can be kept, given another role, deleted, or preceded and
followed by new empty turns; each edit has a cost, and the cheapest edits win.

The cheapest edits are found with a small automaton of four states: what a row
may do is a matrix of costs from state to state, and a stretch of rows is the
min-plus product of its matrices.  Rows of the same kind in a row form a run,
and a run of any length is passed with the binary powers of one matrix, which
are kept.  The choices are then unrolled from the start, block by block.

Rows stay spread over the cluster: they are sorted into ranges by conversation
and turn, so one conversation may span many tasks, and only one letter for the
role and one for the fault of each row come together to find the edits.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift.llm.storage import run_folder, stored

WHITE_SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."

RELABEL_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1
IMPOSSIBLE = 1 << 60

# What has been written so far ends with: nothing, a system, a user or an assistant turn.
STATES = ("", "s", "u", "a")
NEXT_TURN = {"": "u", "s": "u", "u": "a", "a": "u"}
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
MAY_END = ("", "a")
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}

# Counts every place with two initials that may not stand side by side.
ILLEGAL_NEIGHBOURS = "(?=..)(?!su|ua|au)"

# Edits by letter: Delete, Insert, Keep and Relabel.  A new role follows as "u" or "a".
ONE_ROW = r"(?:I[ua])*(?:D|K|R[ua])(?:(?:I[ua])+$)?"
ONE_TURN = r"[IR][ua]|K"
KEPT_BLOCK = 8

Costs = tuple[int, ...]


def _through(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    """The least cost from each state, through a matrix and then on from there."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in matrix)


def _product(first: tuple[Costs, ...], second: tuple[Costs, ...]) -> tuple[Costs, ...]:
    columns = [_through(first, column) for column in zip(*second)]
    return tuple(zip(*columns))


def _insertions(a: str, b: str) -> int:
    """What it costs to get from one state to another by inserting turns alone."""
    cost = 0
    for _ in STATES:
        if a == b:
            return cost
        a, cost = NEXT_TURN[a], cost + INSERT_COST
    return IMPOSSIBLE


def _edits(kind: str, state: str) -> Iterator[tuple[str, int, str]]:
    """What can be done with a row itself: the edit, its cost and the state behind it.

    ``kind`` is the initial of the row's role, in upper case if the row is truncated,
    or ``x`` if it has to go.
    """
    yield "D", DELETE_COST, state
    if kind != "x":
        extra = TRUNCATED_COST if kind.isupper() else 0
        if kind.lower() in MAY_FOLLOW[state]:
            yield "K", extra, kind.lower()
        yield "R" + NEXT_TURN[state], RELABEL_COST + extra, NEXT_TURN[state]


INSERTING = tuple(tuple(_insertions(a, b) for b in STATES) for a in STATES)
AT_END = _through(INSERTING, tuple(0 if s in MAY_END else IMPOSSIBLE for s in STATES))


@functools.cache
def power(kind: str, k: int) -> tuple[Costs, ...]:
    """The costs of passing 2^k rows of one kind, from state to state."""
    if k:
        return _product(power(kind, k - 1), power(kind, k - 1))
    edits = [list(_edits(kind, state)) for state in STATES]
    own = tuple(tuple(min((c for _, c, s in e if s == b), default=IMPOSSIBLE) for b in STATES) for e in edits)
    return _product(INSERTING, own)


def one_row(kind: str, state: str, after: Costs) -> tuple[str, str]:
    """The cheapest edits of a row, the first in the alphabet among equals, and the state behind them."""
    best = dict(zip(STATES, _through(power(kind, 0), after)))
    behind = dict(zip(STATES, after))
    edits = ""
    while True:
        inserted = NEXT_TURN[state]
        options = [(e, s, True) for e, cost, s in _edits(kind, state) if cost + behind[s] == best[state]]
        if INSERT_COST + best[inserted] == best[state]:
            options.append(("I" + inserted, inserted, False))
        edit, state, done = min(options)
        edits += edit
        if done:
            return edits, state


def _block(kind: str, k: int, state: str, after: Costs) -> tuple[str, str]:
    """The edits of 2^k rows of one kind, given what everything behind them costs from each state."""
    if not k:
        return one_row(kind, state, after)
    first, state = block(kind, k - 1, state, _through(power(kind, k - 1), after))
    second, state = block(kind, k - 1, state, after)
    return first + second, state


_kept_block = functools.lru_cache(maxsize=20_000)(_block)


def block(kind: str, k: int, state: str, after: Costs) -> tuple[str, str]:
    """As ``_block``; only differences between costs matter, so equal blocks are worked out once."""
    least = min(after)
    return (_kept_block if k <= KEPT_BLOCK else _block)(kind, k, state, tuple(c - least for c in after))


def cheapest_edits(stretches: list[str]) -> tuple[int, list[str]]:
    """The least cost of repairing a conversation, and the edits for each stretch of its rows.

    A stretch has one letter a row, as in ``_edits``.
    """
    blocks = []
    for number, stretch in enumerate(stretches):
        for kind, run in itertools.groupby(stretch):
            length = sum(1 for _ in run)
            blocks += [(number, kind, k) for k in range(length.bit_length()) if length >> k & 1]
    after = [AT_END]
    for _, kind, k in reversed(blocks):
        after.append(_through(power(kind, k), after[-1]))
    cost = after.pop()[0]
    edits, state = [[] for _ in stretches], ""
    for number, kind, k in blocks:
        done, state = block(kind, k, state, after.pop())
        edits[number].append(done)
    found = ["".join(e) for e in edits]
    while state not in MAY_END:
        state = NEXT_TURN[state]
        found[-1] += "I" + state
    return cost, found


def rows_in_order(rows: DataFrame) -> DataFrame:
    """The rows of all conversations in order, with a growing number ``at`` and their first ``fault``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Rows without a turn come first, and those of one turn are ordered by role and
    text.  Null roles and texts count as one space.
    """
    whole = rows.select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    folder = run_folder(rows.sparkSession, "conversations")
    ordered = whole.orderBy("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered, f"{folder}/ordered")
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(end == "", BLANK)
        .when(~F.col("is_first"), DUPLICATE)
        .when(~F.right(end, F.lit(1)).isin(*".!?"), TRUNCATED)
        .otherwise(SOUND)
    )
    marked = ordered.join(first.select("at", F.lit(True).alias("is_first")), "at", "left")
    return stored(
        marked.withColumn("is_first", F.coalesce("is_first", F.lit(False))).select("at", *whole.columns, fault.alias("fault")),
        f"{folder}/marked",
    )


def letters_in_order(ordered: DataFrame) -> DataFrame:
    """For each conversation the stretches of its rows, one for each task that sorted some of them.

    Each stretch has the number of its first row, the initials of the roles (``o``
    for others) and the kinds of rows that the edits depend on.
    """
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    kind = (
        F.when(F.col("fault").isin(BLANK, DUPLICATE), "x")
        .when(F.col("fault") == TRUNCATED, F.upper(initial))
        .otherwise(initial)
    )
    letters = F.array_sort(F.collect_list(F.struct("at", initial.alias("initial"), kind.alias("kind"))))
    stretches = ordered.groupBy("conv_id", F.shiftright("at", 33).alias("task")).agg(letters.alias("rows")).select(
        "conv_id",
        F.col("rows")[0]["at"].alias("first_at"),
        F.array_join("rows.initial", "").alias("initials"),
        F.array_join("rows.kind", "").alias("kinds"),
    )
    return stretches.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("first_at", "initials", "kinds"))).alias("stretches")
    )


def find_edits(ordered: DataFrame) -> DataFrame:
    """The least cost of repairing each conversation, and the edits for each stretch of its rows."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest_edits([s["kinds"] for s in row]) for row in batch.column("stretches").to_pylist()]
            yield batch.append_column("cost", pa.array([cost for cost, _ in found], pa.int64())).append_column(
                "edits", pa.array([edits for _, edits in found], pa.list_(pa.string()))
            )

    letters = letters_in_order(ordered)
    schema = T.StructType([*letters.schema.fields, T.StructField("cost", T.LongType()),
                           T.StructField("edits", T.ArrayType(T.StringType()))])
    return letters.mapInArrow(solve, schema)


def apply_edits(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``at`` and ``part`` for the order, ``role`` and ``text``."""
    stretches = edits.select(F.explode(F.arrays_zip("stretches", "edits")).alias("s"))
    by_row = stretches.select(
        F.col("s.stretches.first_at").alias("first_at"),
        F.posexplode(F.regexp_extract_all("s.edits", F.lit(ONE_ROW), F.lit(0))).alias("place", "edit"),
    ).select((F.col("first_at") + F.col("place")).alias("at"), "edit")
    turns = ordered.join(by_row, "at").select(
        "conv_id", "at", "role", "text",
        F.posexplode(F.regexp_extract_all("edit", F.lit(ONE_TURN), F.lit(0))).alias("part", "done"),
    )
    new_role = F.when(F.right("done", F.lit(1)) == "u", "user").otherwise("assistant")
    return turns.select(
        "conv_id", "at", "part",
        F.when(F.col("done") == "K", F.col("role")).otherwise(new_role).alias("role"),
        F.when(F.col("done").startswith("I"), "").otherwise(F.col("text")).alias("text"),
    )


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations; returns a report and the repaired rows.

    The report has a row for each conversation: ``gaps`` in its turn numbers, its
    ``blank``, ``duplicate`` and ``truncated`` rows (each row's first fault counts),
    ``illegal`` neighbours among the roles, the ``cost`` of the repair, and the
    ``audit``: the initials of the edits Delete, Insert, Keep and Relabel in order.
    Among the cheapest repairs it is the one whose audit comes first in the alphabet.
    The repaired rows are those of ``apply_edits``.

    ``rows_in_order`` says what it needs and how nulls count.  Rows with a null
    ``conv_id`` form one conversation, repeated rows are duplicates, and an empty
    table gives two empty ones.
    """
    ordered = rows_in_order(rows)
    edits = stored(find_edits(ordered), run_folder(rows.sparkSession, "conversation-edits"))
    turns = ordered.groupBy("conv_id", "turn").agg(
        *(F.count(F.when(F.col("fault") == fault, 1)).alias(name) for name, fault in FAULTS.items())
    )
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(name).alias(name) for name in FAULTS),
    )
    initials = F.array_join("stretches.initials", "")
    solved = edits.select(
        F.col("conv_id").alias("edited_id"),
        F.regexp_count(initials, F.lit(ILLEGAL_NEIGHBOURS)).cast("long").alias("illegal"),
        "cost",
        F.regexp_replace(F.array_join("edits", ""), "[ua]", "").alias("audit"),
    )
    report = counts.join(solved, F.col("conv_id").eqNullSafe(F.col("edited_id"))).drop("edited_id")
    return report, apply_edits(ordered, edits)


def digest_conversations(rows: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines.

    ``rows`` are ordered by ``at`` and ``part``.  A digest is taken in one go, so a
    conversation's rows pass one task, but they stream through it and are never held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or conv_id != current:
                    if state is not None:
                        ids.append(current)
                        digests.append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    lines = rows.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.concat_ws(":", "role", "text").alias("line")
    )
    return lines.mapInArrow(digest, "conv_id long, sha256 string")
