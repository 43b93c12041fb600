"""Repair the structure of conversations with the fewest edits, and say what was done.

A repaired conversation is empty, or an optional system turn and then pairs of user and
assistant turns. Turns are kept, given another role or deleted, and empty ones are
inserted; the cheapest edits are found by dynamic programming over four states.

Conversations can be very long, so they are cut into chunks. Each chunk works out its costs
backwards from a guess at what the chunk after it costs. Only the differences between the
states' costs matter, and they soon stop to depend on the guess: passes over the chunks
repair wrong guesses, each only as far back as the costs still differ by more than a
constant. With the right costs, one look at each turn finds the edits from front to back.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.llm.groups import stored
from loadstar.llm.words import SPACES, bound_batches

#: Bounds of a chunk.
CHUNK_TURNS, CHUNK_CHARS = 4096, 1 << 20
#: Each pass lets a task repair this many times more neighbouring chunks in a row.
SPAN_GROWTH = 32

_BLANK = "".join(map(chr, SPACES.tolist()))

# Edits and their costs. A cut-off turn that stays costs one more.
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
COST = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
# What the last turn so far was: none, system, user, assistant. Each has one role that an
# inserted or changed turn can take, and that leads to another state.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLE = {USER: "user", ASSISTANT: "assistant"}
Costs = tuple[int, int, int, int]
#: Costs and edits of each state after the last turn.
END: Costs = (0, 2 * INSERT, INSERT, 0)
LAST_EDITS = ("", "II", "I", "")


@functools.lru_cache(maxsize=None)
def step(turn: str, after: Costs) -> tuple[Costs, list[tuple[str, int]]]:
    """Costs of the states before a turn, the least being 0, and the edits that each takes.

    ``turn`` is a code from :func:`code_of`. Edits are letters up to the one that uses the turn, with the
    state that they lead to. Of equally cheap edits, the first by letter are taken.
    """
    cut_off = turn.isupper()
    uses = []
    for state in range(4):
        edits = {"D": (DELETE + after[state], state)}
        if turn not in "bd":
            kept = KEPT.get(turn.lower(), {}).get(state)
            if kept is not None:
                edits["K"] = cut_off + after[kept], kept
            edits["R"] = REROLE + cut_off + after[NEXT[state]], NEXT[state]
        uses.append(edits)
    costs = [min(cost for cost, _ in edits.values()) for edits in uses]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    chosen = []
    for state in range(4):
        letters = ""
        while not letters or letters[-1] == "I":
            cheapest = {letter: to for letter, (cost, to) in uses[state].items() if cost == costs[state]}
            if INSERT + costs[NEXT[state]] == costs[state]:
                cheapest["I"] = NEXT[state]
            letter = min(cheapest)
            letters, state = letters + letter, cheapest[letter]
        chosen.append((letters, state))
    least = min(costs)
    return tuple(cost - least for cost in costs), chosen


def code_of(role: str, text: str, again: bool) -> str:
    """``b`` for a blank turn, ``d`` for a duplicate, else the role's initial (``o`` for a
    role that no conversation may have), in upper case if the text is cut off."""
    if not text.strip(_BLANK):
        return "b"
    if again:
        return "d"
    initial = role[:1] if role[:1] in KEPT else "o"
    return initial.upper() if is_cut_off(text) else initial


def is_cut_off(text: str) -> bool:
    """Whether a text that isn't blank lacks a final ``.``, ``!`` or ``?``."""
    return text.rstrip(_BLANK)[-1] not in ".!?"


def costs_before(turns: str, after: Costs) -> Costs:
    for turn in reversed(turns):
        after = step(turn, after)[0]
    return after


def corrected(turns: str, guess: Costs, before: Costs, after: Costs) -> Costs:
    """Costs before a chunk, given that ``guess`` after it led to ``before``."""
    for turn in reversed(turns):
        if guess == after:
            return before
        guess, after = step(turn, guess)[0], step(turn, after)[0]
    return after


# --- chunks ------------------------------------------------------------------------------

_CHUNK = {"conv_id": pa.int64(), "place": pa.int64(), "whole": pa.bool_(), "codes": pa.string(),
          "turns": pa.list_(pa.int64()), "roles": pa.list_(pa.string()), "texts": pa.list_(pa.string())}
_COSTS = {"conv_id": pa.int64(), "place": pa.int64(), "codes": pa.string(), "before": pa.list_(pa.int32()),
          "after": pa.list_(pa.int32())}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _batches(rows: Iterator[Sequence], columns: dict[str, pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), columns.values())], list(columns))


def _chunks(rows: Iterator[tuple], most_turns: int = CHUNK_TURNS) -> Iterator[tuple]:
    """Cut sorted ``conv_id, turn, role, text, again`` into chunks.

    ``whole`` chunks surely hold all of their conversation. The first and last
    conversation here may go on in the neighbouring tasks.
    """
    place = TaskContext.get().partitionId() << 32
    previous, last = None, None
    for number, (conv_id, turns) in enumerate(groupby(rows, itemgetter(0))):
        if last:
            yield last
        codes, held, size, last, cut = [], [], 0, None, number == 0
        for row in turns:
            _, turn, role, text, again = row
            codes.append(code_of(role, text, again or row[:4] == previous))
            previous = row[:4]
            held.append((turn, role, text))
            size += len(text)
            if len(held) >= most_turns or size >= CHUNK_CHARS:
                cut = True
                yield conv_id, place, False, "".join(codes), *zip(*held)
                place += 1
                codes, held, size = [], [], 0
        if held:
            last = conv_id, place, not cut, "".join(codes), *zip(*held)
            place += 1
    if last:
        yield *last[:2], False, *last[3:]


def chunked(turns: DataFrame) -> DataFrame:
    """The conversations in order, as chunks whose turns have codes."""
    bound_batches(turns.sparkSession)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    # Equal turns in a row are told apart while they are read. Those further apart are found here.
    said = rows.withColumn("said", F.md5("text"))
    first = F.min(F.struct("turn"))
    repeats = (said.groupBy("conv_id", "role", "said").agg(first.alias("first"), F.max(F.struct("turn")).alias("last"))
               .where("first < last").select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"),
                                             F.col("said").alias("_said"), "first"))
    same = (F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role"))
            & (F.col("said") == F.col("_said")))
    again = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    marked = said.join(repeats, same, "left").select("conv_id", "turn", "role", "text", again.alias("again"))
    return stored(marked.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
                  .sortWithinPartitions("conv_id", "turn", "role", "text")
                  .mapInArrow(lambda batches: _batches(_chunks(_rows(batches)), _CHUNK, 1),
                              "conv_id long, place long, whole boolean, codes string, turns array<long>, "
                              "roles array<string>, texts array<string>"), "conversations")


def _guessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(((*row, costs_before(row[2], END), END) for row in _rows(batches)), _COSTS)


def _repaired_guesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come from the last chunk to the first, with the costs found for the next one."""
    def repair() -> Iterator[tuple]:
        latest, found = None, None
        for conv_id, place, codes, before, after, following in _rows(batches):
            right = found if latest == (conv_id, place + 1) else tuple(following or END)
            found = corrected(codes, tuple(after), tuple(before), right)
            latest = conv_id, place
            yield conv_id, place, codes, found, right

    return _batches(repair(), _COSTS)


def costs_after(chunks: DataFrame) -> DataFrame:
    """``conv_id, place, after``: the right costs behind each chunk of cut conversations.

    A pass handles runs of neighbouring chunks. The runs grow with each pass, so a few
    passes suffice even where the costs of the states never come together.
    """
    schema = "conv_id long, place long, codes string, before array<int>, after array<int>"
    number = F.expr("row_number() OVER (PARTITION BY conv_id ORDER BY place)").cast("long")
    # One small row for each chunk.
    numbers = chunks.select("conv_id", "place").select("*", number.alias("number"))
    known = chunks.select("place", "codes").join(numbers, "place").select("conv_id", "number", "codes") \
        .mapInArrow(_guessed, schema).checkpoint()
    span = 1
    while True:
        following = known.select(F.col("conv_id").alias("_conv"), (F.col("place") - 1).alias("_place"),
                                 F.col("before").alias("following"))
        pairs = known.join(following, F.col("conv_id").eqNullSafe(F.col("_conv"))
                           & (F.col("place") == F.col("_place")), "left").drop("_conv", "_place")
        if pairs.where("following <> after").isEmpty():
            return numbers.join(known.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), "after"),
                                F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("number") == F.col("_place"))) \
                .select("place", "after")
        known = (pairs.repartition("conv_id", F.floor(F.col("place") / span))
                 .sortWithinPartitions("conv_id", F.desc("place"))
                 .mapInArrow(_repaired_guesses, schema).checkpoint())
        span *= SPAN_GROWTH


# --- results --------------------------------------------------------------------------------

def _edits(codes: str, after: Costs, state: int) -> Iterator[tuple[str, int]]:
    """The edits that use each turn of a chunk, from front to back."""
    costs = []
    for code in reversed(codes):
        costs.append(after)
        after = step(code, after)[0]
    for code in codes:
        letters, state = step(code, costs.pop())[1][state]
        yield letters, state


def _repaired(chunks: Iterator[tuple]) -> Iterator[tuple[str, str | None, str | None]]:
    """Each edit of one conversation: its letter, and the turn's role and text unless it is deleted."""
    state = NONE
    for _, _, codes, _, roles, texts, after in chunks:
        for (letters, to), role, text in zip(_edits(codes, tuple(after or END), state), roles, texts):
            for letter in letters:
                if letter == "D":
                    yield letter, None, None
                elif letter == "K":
                    yield letter, role, text
                else:
                    state = NEXT[state]
                    yield letter, ROLE[state], "" if letter == "I" else text
            state = to
    for letter in LAST_EDITS[state]:
        state = NEXT[state]
        yield letter, ROLE[state], ""


def _report(conv_id: int | None, chunks: Iterator[tuple]) -> tuple:
    blank, duplicate, truncated, illegal, distinct = 0, 0, 0, 0, 0
    first, last, initial = None, None, None

    def counted() -> Iterator[tuple]:
        nonlocal blank, duplicate, truncated, illegal, distinct, first, last, initial
        for chunk in chunks:
            _, _, codes, turns, roles, *_ = chunk
            blank += codes.count("b")
            duplicate += codes.count("d")
            truncated += sum(map(str.isupper, codes))
            for turn, role in zip(turns, roles):
                if initial is not None and initial + role[:1] not in ("su", "ua", "au"):
                    illegal += 1
                initial = role[:1]
                if turn is not None and turn != last:
                    distinct += 1
                    last = turn
                    first = turn if first is None else first
            yield chunk

    audit, cost, digest, mark = [], 0, hashlib.sha256(), ""
    for letter, role, text in _repaired(counted()):
        audit.append(letter)
        cost += COST[letter] + (letter in "KR" and is_cut_off(text))
        if role is not None:
            digest.update(f"{mark}{role}:{text}".encode())
            mark = "\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    return conv_id, gaps, blank, duplicate, truncated, illegal, cost, "".join(audit), digest.hexdigest()


def _in_order(turns: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to the chunks of one conversation after the other."""
    chunks = chunked(turns)
    columns = ["conv_id", "place", "codes", "turns", "roles", "texts"]
    whole = chunks.where("whole").select(*columns, F.lit(None).cast("array<int>").alias("after"))
    cut = chunks.where("NOT whole")
    cut = (cut.join(costs_after(cut), "place").select(*columns, "after")
           .repartition("conv_id").sortWithinPartitions("conv_id", "place"))
    return whole.mapInArrow(work, schema).unionByName(cut.mapInArrow(work, schema))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations; turns are numbered from 0.

    Rows are taken by ``turn``, nulls first, then by role and text. A null role or text
    counts as one space, and rows with a null ``conv_id`` as one conversation. Blank turns
    and turns that repeat an earlier one are always deleted. A conversation of which
    nothing is worth keeping has no rows. Other columns are ignored.
    """
    columns = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv_id, turn, role, text) for conv_id, chunks in groupby(_rows(batches), itemgetter(0))
                         for turn, (role, text) in enumerate(
                             (role, text) for _, role, text in _repaired(chunks) if role is not None)), columns)

    return _in_order(turns, work, "conv_id long, turn long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and how :func:`repaired_turns` mends it.

    ``gaps`` counts missing turn numbers; ``blank, duplicate, truncated`` count turns by
    their first fault (no text, the same role and text as an earlier turn, no final ``.``,
    ``!`` or ``?``); ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` has a letter for each edit: Keep, Rerole, Delete, Insert. Among equally cheap
    edits, those with the first ``audit`` by ASCII are taken. ``repaired_sha256`` is taken over
    the repaired turns, written as ``role:text`` lines.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = {"conv_id": pa.int64(), **dict.fromkeys(names, pa.int64()),
               "audit": pa.string(), "repaired_sha256": pa.string()}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_report(conv_id, chunks) for conv_id, chunks in groupby(_rows(batches), itemgetter(0))),
                        columns)

    return _in_order(turns, work, f"conv_id long, {', '.join(f'{c} long' for c in names)}, "
                                  "audit string, repaired_sha256 string")
