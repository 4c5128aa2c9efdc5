"""Repairs the order of roles in conversations with a generalised LR parser.

A conversation should be empty, or be an optional system turn followed by pairs of a
user and an assistant turn:

    conversation -> (nothing) | system pairs | pairs
    pairs        -> pairs user assistant | user assistant

The parser reads the turns in order. At each turn every living stack tries to keep the
turn, to give it another role or to delete it, and may insert an empty turn before it;
each edit has a cost. Stacks share their lower parts, and of stacks with the same top
only the one with the least (cost, edits) lives on: all that may follow depends on
the top alone. So a few stacks are enough for a conversation of any length.

Rows are sorted once over all conversations and cut into parts that fit a task. A part
in the middle of a long conversation is parsed from every possible stack top, and the
parts' results are then chained. No task holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.llm.common import BLANKS
from halfstar.session import materialize

# The LR(0) table of the grammar above; s, u and a are the roles' initials.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 6, (5, "u"): 6, (6, "a"): 7}
POPPED = {3: 2, 7: 3}  # complete "pairs": how many symbols they replace
GOTO = {0: 4, 1: 5}
ACCEPTING = (0, 4, 5)
# One stack, as (top, lower part), for each top that a part of a conversation can start with.
ENTRIES = {0: (0, None), 1: (1, (0, None)), 2: (2, (0, None)), 4: (4, (0, None)),
           5: (5, (1, (0, None))), 6: (6, (4, (0, None)))}

KEEP, REROLE, DELETE, INSERT = "KRDI"
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
# How a turn is written for the parser: its initial ("-" for any other role), in upper
# case if its text is truncated, or GONE if it must be deleted.
OTHER, OTHER_TRUNCATED, GONE = "-", "_", "x"
# After so many turns the edits that all stacks agree on are set aside.
SETTLE_EVERY = 512
PART = ["conv_id", "part", "first_place", "initials"]

Stacks = dict[int, tuple[int, str, tuple]]


def push(stack: tuple, role: str) -> tuple | None:
    """The stack after one more turn, or None where the grammar allows no such turn."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in POPPED:
        for _ in range(POPPED[state]):
            stack = stack[1]
        stack = (GOTO[stack[0]], stack)
    return stack


def offer(stacks: Stacks, cost: int, edits: str, stack: tuple | None) -> bool:
    """Merges a stack into those with the same top; False if it is no better."""
    if stack is None or (stack[0] in stacks and stacks[stack[0]][:2] <= (cost, edits)):
        return False
    stacks[stack[0]] = (cost, edits, stack)
    return True


def with_inserts(stacks: Stacks) -> Stacks:
    """All stacks that inserting empty turns can lead to."""
    todo = list(stacks)
    while todo:
        cost, edits, stack = stacks[todo.pop()]
        for role in ROLES:
            grown = push(stack, role)
            if offer(stacks, cost + INSERT_COST, edits + INSERT, grown):
                todo.append(grown[0])
    return stacks


def parse(turns: str, entry: int, last: bool) -> list[tuple[int, int, str]]:
    """(top, cost, edits) of every stack that is left after ``turns``, begun with the stack ``entry``."""
    settled, stacks = [], {entry: (0, "", ENTRIES[entry])}
    for n, turn in enumerate(turns):
        new: Stacks = {}
        extra = TRUNCATED_COST if turn.isupper() or turn == OTHER_TRUNCATED else 0
        for cost, edits, stack in with_inserts(stacks).values():
            offer(new, cost + DELETE_COST, edits + DELETE, stack)
            if turn != GONE:
                offer(new, cost + extra, edits + KEEP, push(stack, turn.lower()))
                for role in ROLES:
                    offer(new, cost + extra + RETYPE_COST, edits + REROLE, push(stack, role))
        stacks = new
        if n % SETTLE_EVERY == 0:
            # what all stacks agree on is settled and need not be copied any more
            same = len(commonprefix([e for _, e, _ in stacks.values()]))
            settled.append(next(iter(stacks.values()))[1][:same])
            stacks = {top: (c, e[same:], s) for top, (c, e, s) in stacks.items()}
    if last:
        stacks = with_inserts(stacks)
    done = "".join(settled)
    return [(top, cost, done + edits) for top, (cost, edits, _) in stacks.items()]


def chain(parts: list[dict]) -> tuple[int, list[tuple[int, str]]]:
    """The least cost of a conversation, and for each part the stack top that it begins with and its edits."""
    ways = {0: (0, "", [])}
    for part in parts:
        new: dict[int, tuple[int, str, list]] = {}
        for step in part["steps"]:
            if step["entry"] in ways:
                cost, edits, way = ways[step["entry"]]
                found = (cost + step["cost"], edits + step["edits"])
                if step["top"] not in new or found < new[step["top"]][:2]:
                    new[step["top"]] = (*found, [*way, (step["entry"], step["edits"])])
        ways = new
    cost, _, way = min(ways[top] for top in ACCEPTING if top in ways)
    return cost, way


def illegal_neighbours(initials: str) -> int:
    return sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:]))


def ordered_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns in order, written once, and what is wrong with each.

    ``place`` numbers the rows of a part without gaps, part by part. A turn has at most
    one fault: blank, else duplicate (same role and text earlier in the conversation),
    else truncated (the text doesn't end with ``.``, ``!`` or ``?``).
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    placed = materialize(
        rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40))
        .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns")
    earliest = (placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
                .select("place", F.lit(True).alias("is_first")))
    ends = placed.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"),
                         F.substring(F.btrim("text", F.lit(BLANKS)), -1, 1).alias("end"))
    fault = (F.when(F.col("end") == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("end").isin(*".!?"), "truncated"))
    return placed, materialize(ends.join(earliest, "place", "left").select(
        "conv_id", "turn", "place", fault.alias("fault"),
        F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise(OTHER).alias("initial")), "faults")


def parse_parts(faults: DataFrame) -> DataFrame:
    """(conv_id, part, first_place, initials, steps) for each part of a conversation;
    ``steps`` are the parser's results from every stack top that the part may begin with."""
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), GONE)
            .when(F.col("fault") == "truncated", F.translate("initial", "sua" + OTHER, "SUA" + OTHER_TRUNCATED))
            .otherwise(F.col("initial")))
    turn = F.struct("place", "initial", sign.alias("sign"))
    parts = (faults.groupBy("conv_id", F.shiftright("place", 33).alias("part"))
             .agg(F.sort_array(F.collect_list(turn)).alias("all")))
    of_conversation = Window.partitionBy("conv_id")
    parts = parts.select(
        "conv_id", "part", F.col("all")[0]["place"].alias("first_place"), F.array_join("all.initial", "").alias("initials"),
        F.array_join("all.sign", "").alias("turns"), (F.col("part") == F.min("part").over(of_conversation)).alias("is_first"),
        (F.col("part") == F.max("part").over(of_conversation)).alias("is_last"))
    step = pa.struct([("entry", pa.int32()), ("top", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            steps = [[{"entry": entry, "top": top, "cost": cost, "edits": edits}
                      for entry in ([0] if is_first else ENTRIES) for top, cost, edits in parse(turns, entry, is_last)]
                     for turns, is_first, is_last in zip(*(b.column(c).to_pylist() for c in ("turns", "is_first", "is_last")))]
            yield b.select(PART).append_column("steps", pa.array(steps, pa.list_(step)))
    return parts.mapInArrow(run, schema_of(faults, "part long, first_place long, initials string, "
                                                   "steps array<struct<entry: int, top: int, cost: long, edits: string>>"))


def schema_of(rows: DataFrame, more: str) -> StructType:
    """``conv_id`` as in ``rows``, and more columns."""
    return StructType([rows.schema["conv_id"], *StructType.fromDDL(more)])


def chain_parts(parts: DataFrame) -> DataFrame:
    """(conv_id, illegal, cost, audit, ways): each conversation's cheapest repair, and
    the share of each part in it."""
    way_type = pa.struct([("first_place", pa.int64()), ("entry", pa.int32()), ("edits", pa.string()), ("initials", pa.string())])
    whole = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "first_place", "initials", "steps"))).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for all_parts in b.column("parts").to_pylist():
                cost, way = chain(all_parts)
                out.append((illegal_neighbours("".join(p["initials"] for p in all_parts)), cost, "".join(e for _, e in way),
                            [{"first_place": p["first_place"], "entry": entry, "edits": edits, "initials": p["initials"]}
                             for p, (entry, edits) in zip(all_parts, way)]))
            columns = list(zip(*out)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.string(), pa.list_(way_type)]
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), *map(pa.array, columns, types)],
                                             ["conv_id", "illegal", "cost", "audit", "ways"])
    return whole.mapInArrow(run, schema_of(parts, "illegal long, cost long, audit string, ways array<struct<"
                                                  "first_place: long, entry: int, edits: string, initials: string>>"))


def edited_turns(first_place: int, entry: int, edits: str, initials: str) -> Iterator[tuple[int, int | None, str | None, str]]:
    """(position, place of the turn or None, new role or None, edit) of the turns that stay or are new."""
    due, row = "a" if entry in (2, 6) else "u", 0
    for n, edit in enumerate(edits):
        source = None if edit == INSERT else first_place + row
        if edit == KEEP:
            due = initials[row]
        if edit != DELETE:
            # positions leave room for the inserted turns of a part
            yield 2 * first_place + n, source, None if edit == KEEP else ROLES[due], edit
            due = "a" if due == "u" else "u"
        row += edit != INSERT


def repaired_turns(chained: DataFrame, placed: DataFrame) -> DataFrame:
    """(conv_id, position, turn, role, text, edit) of the repaired conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ways = b.column("way").to_pylist()
            turns = [(i, *t) for i, way in enumerate(ways) for t in edited_turns(**way)]
            index, *columns = list(zip(*turns)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([b.column("conv_id").take(pa.array(index, pa.int64())), *map(pa.array, columns, types)],
                                             ["conv_id", "position", "place", "new_role", "edit"])
    edits = materialize(chained.select("conv_id", F.explode("ways").alias("way")).mapInArrow(
        run, schema_of(chained, "position long, place long, new_role string, edit string")), "edits")
    new = edits.where("place IS NULL").select("conv_id", "position", F.lit(None).cast(placed.schema["turn"].dataType).alias("turn"),
                                              F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    old = edits.where("place IS NOT NULL").drop("conv_id").join(placed, "place").select(
        "conv_id", "position", "turn", F.coalesce("new_role", "role").alias("role"), "text", "edit")
    return old.unionByName(new)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs all conversations; returns a report and the repaired turns.

    Report: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit), one row
    per conversation. ``gaps`` counts turn numbers that are missing between the first and the
    last, ``illegal`` the neighbours whose roles may not follow each other. ``audit`` has
    one letter per edit, in order: K keeps a turn, R gives it another role, D deletes it, I
    inserts an empty one. Blank and duplicate turns are always deleted. Of equally cheap
    repairs the alphabetically first is taken.

    Turns: (conv_id, position, turn, role, text, edit), ordered by ``position``.

    Turns without a number come first, equal numbers are ordered by role, then text. Null
    roles and texts count as empty. Rows without a conv_id form one conversation. An
    empty table gives two empty results; other columns are ignored.
    """
    placed, faults = ordered_turns(conversations)
    chained = materialize(chain_parts(parse_parts(faults)), "repairs")
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = faults.groupBy("conv_id").agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
                                          *map(count, ("blank", "duplicate", "truncated")))
    report = match_ids(found, chained.drop("ways"))
    return report, repaired_turns(chained, placed)


def match_ids(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins on ``conv_id``, where null matches null."""
    other = right.withColumnRenamed("conv_id", "_other")
    return left.join(other, F.col("conv_id").eqNullSafe(F.col("_other")), how).drop("_other")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) over ``role:text`` of the turns, joined by line feeds.
    The texts stream through the hash in order and are never held together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for b in batches:
            ids, done = [], []
            for conv_id, role, text in zip(*(c.to_pylist() for c in b.columns)):
                if digest is not None and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        ids.append(current)
                        done.append(digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, b.schema.field(0).type), pa.array(done, pa.string())], names)
            kind = b.schema.field(0).type
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names)
    names = ["conv_id", "repaired_sha256"]
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
            .mapInArrow(run, schema_of(turns, "repaired_sha256 string")))


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The report for every id in ``conv_ids``, with a digest of the repaired turns.
    Conversations without any turn have zeros and the digest of nothing."""
    report, turns = repair(conversations)
    both = match_ids(report, conversation_digests(turns), "left")
    nothing = {c: "" if c == "audit" else 0 for c in report.columns[1:]} | {"repaired_sha256": hashlib.sha256().hexdigest()}
    return match_ids(conv_ids.select("conv_id").distinct(), both, "left").fillna(nothing, list(nothing))
