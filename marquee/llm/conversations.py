"""Mending conversations whose turns are lost, repeated, cut off or out of order.

A whole conversation is an optional system turn and then pairs of a user's and
an assistant's turn.  Each row can be kept (K), given the role that is due (R),
or deleted (D), and an empty turn can be inserted (I); the cheapest edits win.
They are a shortest path over four states: nothing yet, after the system turn,
after a user's turn, after an assistant's turn.

The search runs backwards, from the cost of what follows.  So that a long
conversation does not wait for one task, it is cut into chunks, and every chunk
starts at once from a guess of the costs behind it.  Then chunks are worked
again whose neighbour found other costs, until they differ by no more than a
constant, which never changes a choice.  That is soon so: a few turns decide
what is cheapest, whatever follows.  A chunk in which all rows go passes costs
on unchanged, so a run of such chunks takes a pass for each.  With the costs
known, the edits are traced forwards in the same way, from the state in which
the chunk before ended.

Only a letter for each row takes part in the search.  Texts are shuffled once,
to be put together with the edits.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.columns import store
from marquee.operators.joins import join_lookup
from marquee.operators.ranking import number_rows

# Rows in a chunk; a letter each.
CHUNK_ROWS = 1 << 16

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
BLANKS = " \t\n\x0b\x0c\r"
FAULTS = {"b": "blank", "d": "duplicate"}

# States: 0 nothing yet, 1 after the system turn, 2 after a user's, 3 after an assistant's.
_DUE = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
# What is missing to a whole conversation at its end, by state.
_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]


@lru_cache(maxsize=100_000)
def _step(letter: str, after: Costs) -> tuple[Costs, str]:
    """Costs before a row from those after it, less their least; and the best edit by state, ties to the first letter."""
    if letter in FAULTS:
        return after, "DDDD"
    extra = CUT_OFF if letter.isupper() else 0
    ways = []
    for state in range(4):
        own = [(DELETE + after[state], "D"), (REROLE + extra + after[_DUE[state][0]], "R")]
        if (state, letter.lower()) in _KEPT:
            own.append((extra + after[_KEPT[state, letter.lower()]], "K"))
        ways.append(min(own))
    # An inserted turn leads to another state before the same row; two in a row can pay at the beginning only.
    for _ in range(2):
        ways = [min(way, (INSERT + ways[_DUE[state][0]][0], "I")) for state, way in enumerate(ways)]
    least = min(cost for cost, _ in ways)
    return tuple(cost - least for cost, _ in ways), "".join(edit for _, edit in ways)


def _costs_before(letters: str, after: Costs, guess: Costs | None = None, found: Costs | None = None) -> Costs:
    """Costs before a chunk.  ``found`` is what an earlier ``guess`` gave; it holds once both lead to the same costs."""
    for letter in reversed(letters):
        after = _step(letter, after)[0]
        if guess is not None:
            guess = _step(letter, guess)[0]
            if guess == after:
                return found
    return after


def _trace(letters: str, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits of a chunk entered in ``state``, and the state it leaves."""
    choices = []
    for letter in reversed(letters):
        after, edits = _step(letter, after)
        choices.append(edits)
    out = []
    for letter, edits in zip(letters, reversed(choices)):
        while edits[state] == "I":
            out.append("I")
            state = _DUE[state][0]
        out.append(edits[state])
        if edits[state] != "D":
            state = _KEPT[state, letter.lower()] if edits[state] == "K" else _DUE[state][0]
    return "".join(out), state


def _numbers(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


def _text(numbers: tuple[int, ...]) -> str:
    return ",".join(map(str, numbers))


def _each(work: Callable[..., tuple], names: list[str]):
    """A function over Arrow batches that sets the columns ``names`` to what ``work`` makes of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = zip(*(work(**row) for row in batch.select([c for c in batch.schema.names if c not in ("conv_id", "block", "start")]).to_pylist()))
                for name, values in zip(names, made):
                    batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.string()))
                yield batch
    return run


def _settled(chunks: DataFrame, work: Callable[..., tuple], names: list[str], side: int) -> DataFrame:
    """Work on every chunk from its guess ``given``, and again while the neighbour ``found`` something else.

    ``side`` is 1 for the next chunk of the conversation and -1 for the one before.
    """
    run = _each(work, names)
    now = store(chunks.withColumn("due", F.col("given")).mapInArrow(run, chunks.withColumn("due", F.col("given")).schema), "chunks")
    while True:
        beside = now.select(F.col("conv_id").alias("_conv"), (F.col("block") - side).alias("_block"), F.col("found").alias("_due"))
        met = now.join(beside.hint("merge"), F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")), "left")
        met = met.select(*(F.coalesce("_due", "due").alias("due") if c == "due" else F.col(c) for c in now.columns))
        if met.where("due <> given").isEmpty():
            return now
        now = store(met.where("due = given").union(met.where("due <> given").mapInArrow(run, now.schema)), "chunks")


def _find_costs(letters: str, given: str, found: str | None, due: str, **_) -> tuple[str, str]:
    if found is None:
        return due, _text(_costs_before(letters, _numbers(due)))
    return due, _text(_costs_before(letters, _numbers(due), _numbers(given), _numbers(found)))


def _find_edits(letters: str, after: str, due: str, **_) -> tuple[str, str, str]:
    edits, state = _trace(letters, _numbers(after), int(due))
    return due, str(state), edits


def _letter(role: Column, text: Column) -> Column:
    """A row as one letter: its role's initial (o: any other), upper case if the text is cut off; b if blank."""
    said = F.rtrim(text, F.lit(BLANKS))
    initial = F.substring(role, 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(said == "", "b").when(F.right(said, F.lit(1)).isin(".", "!", "?"), letter).otherwise(F.upper(letter))


def _edited_chunks(rows: DataFrame) -> DataFrame:
    """``conv_id, start, letters, edits`` for each chunk; ``start`` holds the place of its first row."""
    places = ["turn", "role", "same"]
    numbered = number_rows(rows.select("conv_id", *places, "letter"), [F.col(c) for c in ("conv_id", *places)], "place")
    # The least place of equal rows; a hot one is reduced inside each task first.
    again = numbered.where("letter <> 'b'").groupBy("same").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    known = join_lookup(numbered, store(again.select("same", "first"), "repeated-turns"), "same", "left")
    letter = F.when((F.col("place") > F.col("first")) & (F.col("letter") != "b"), "d").otherwise(F.col("letter"))
    chunks = known.groupBy("conv_id", F.floor(F.col("place") / CHUNK_ROWS).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda r: r["letter"]), "").alias("letters"),
        F.min(F.struct("place", *places)).alias("start"))
    blank = F.lit(None).cast("string")
    costs = _settled(chunks.select("*", F.lit(_text(_END)).alias("given"), blank.alias("found")), _find_costs, ["given", "found"], 1)
    ready = costs.select("conv_id", "block", "letters", "start", F.col("given").alias("after"), F.lit("0").alias("given"), blank.alias("found"), blank.alias("edits"))
    return _settled(ready, _find_edits, ["given", "found", "edits"], -1)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put edits and rows together.  Each chunk's edits come no later than its first row."""
    nothing = object()
    conv, state, waiting = nothing, 0, deque()
    letters = edits = iter("")
    for batch in batches:
        columns = [batch.column(n) for n in ("conv_id", "turn", "role", "text", "letters", "edits")]
        out = []

        def insert():
            nonlocal state
            state, role = _DUE[state]
            out.append((conv, None, None, role, "", "I", None))

        for own, turn, role, text, some, plan in zip(*(c.to_pylist() for c in columns)):
            if conv is nothing or own != conv:
                while conv is not nothing and _END[state]:
                    insert()
                conv, state, waiting = own, 0, deque()
                letters = edits = iter("")
            if plan is not None:
                waiting.append((some, plan))
                continue
            letter = next(letters, None)
            if letter is None:
                some, plan = waiting.popleft()
                letters, edits = iter(some), iter(plan)
                letter = next(letters)
            while (edit := next(edits)) == "I":
                insert()
            new = role
            if edit == "K":
                state = _KEPT[state, letter.lower()]
            elif edit == "R":
                state, new = _DUE[state]
            out.append((conv, turn, role, new, text, edit, FAULTS.get(letter, "truncated" if letter.isupper() else None)))
        yield _steps(out, columns)
    if conv is not nothing and _END[state]:
        out = []
        while _END[state]:
            state, role = _DUE[state]
            out.append((conv, None, None, role, "", "I", None))
        yield _steps(out, columns)


def _steps(rows: list[tuple], like: list[pa.Array]) -> pa.RecordBatch:
    kinds = [like[0].type, like[1].type, *[pa.string()] * 5]
    values = zip(*rows) if rows else [[]] * 7
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["conv_id", "turn", "was", "role", "text", "edit", "fault"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation whole, one row for each.

    Reads ``conv_id, turn, role, text``.  Returns ``conv_id``; ``turn`` and
    ``was``, the turn and role as they came (null for inserted turns); ``role``
    and ``text`` after the edit; ``edit`` (D, I, K or R); and ``fault``, the
    first that applies: ``blank`` (white space only), ``duplicate`` (role and
    text came before in the conversation), ``truncated`` (does not end in a
    full stop, exclamation or question mark) or null.  Leave out rows with edit
    D to have the repaired conversations.

    Deleting costs 2, a new role 1, an inserted turn 5, and keeping a truncated
    text 5; blank and duplicate rows always go.  Of equally cheap edits, those
    come first that spell the least text.

    Rows are taken by turn, nulls first, then by role and text.  Null roles and
    texts count as empty, and rows without a ``conv_id`` as one conversation.
    The result holds each conversation in one partition and in order.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    same = F.md5(F.concat(*(F.coalesce(F.md5(F.col(c).cast("string")), F.lit("")) for c in ("conv_id", "role", "text"))))
    rows = rows.withColumn("same", F.unhex(same)).withColumn("letter", _letter(F.col("role"), F.col("text")))
    none = F.lit(None).cast("string")
    chunks = _edited_chunks(rows).select("conv_id", "start.turn", "start.role", "start.same", F.lit(0).alias("kind"), none.alias("text"), "letters", "edits")
    both = chunks.union(rows.select("conv_id", "turn", "role", "same", F.lit(1), "text", none, none))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "same", "kind")
    result = T.StructType([T.StructField("conv_id", rows.schema["conv_id"].dataType), T.StructField("turn", T.LongType()),
                           *(T.StructField(c, T.StringType()) for c in ("was", "role", "text", "edit", "fault"))])
    return ordered.mapInArrow(_apply, result)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = object()
    conv, kind, out = nothing, None, []

    def close():
        if conv is not nothing:
            gaps = last - first + 1 - turns if turns else 0
            out.append((conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()))

    def batch_of() -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out), kinds)],
                                          ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"])

    for batch in batches:
        kind = batch.column(0).type
        for own, turn, was, role, text, edit, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if conv is nothing or own != conv:
                close()
                conv, first, last, turns, illegal, cost, audit = own, None, None, 0, 0, 0, []
                faults, before, digest, begun = dict.fromkeys(("blank", "duplicate", "truncated"), 0), None, hashlib.sha256(), False
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            if was is not None:
                illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
                before = was[:1]
            if fault:
                faults[fault] += 1
            audit.append(edit)
            cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
            if edit != "D":
                digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                begun = True
        if out:
            yield batch_of()
            out = []
    close()
    if out:
        yield batch_of()


def summarise_repairs(steps: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``repair_conversations``, which must come as it returned them.

    ``gaps`` (missing turn numbers), how many rows are ``blank``, ``duplicate``
    and ``truncated``, ``illegal`` (neighbouring roles that may not follow each
    other), the ``cost`` of the edits, the edits as text (``audit``) and a
    digest of the repaired turns, ``role:text`` joined by newlines.

    A digest is made of one text from its beginning, so a conversation is read
    by one task, row by row.
    """
    counts = [T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    texts = [T.StructField(c, T.StringType()) for c in ("audit", "repaired_sha256")]
    return steps.mapInArrow(_summaries, T.StructType([steps.schema["conv_id"], *counts, *texts]))
