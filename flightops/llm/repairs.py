"""Repair the structure of conversations at the least cost: an optional system turn, then user and assistant in turn.

Turns may be kept, given the role that fits (``R``), deleted (``D``), or an empty one inserted (``I``). A turn
without text, or one that repeats an earlier one, must go. A turn that seems cut off may stay at a price.

Whether an edit fits depends only on the last role written, so a turn acts as a small matrix: the least cost
from each last role to each other. Equal turns in a row form a run, whose matrices are powers of one, so a
run of any length takes a few steps. The choices are then unrolled the same way, half a run at a time.

Nothing needs a whole conversation's text in one place. One sorted pass turns each conversation into a byte
a turn and finds its edits; a second one streams the texts past these edits and hashes the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
# A turn as one number: 4 * place of its role's initial here (3 for others) + its fault.
INITIALS = "sua"
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
# What was written last: nothing, a system, user or assistant turn. The user or assistant turn that fits next:
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
# The least cost to end well: nothing at all, or an assistant turn last.
ENDING = (0, 2 * INSERT_COST, INSERT_COST, 0)
LEGAL = {(0, 1), (1, 2), (2, 1)}


def edits(symbol: int, last: int) -> list[tuple[str, int, int]]:
    """Ways to treat a turn after the role ``last``, by letter: letter, cost, role then last."""
    role, fault = divmod(symbol, 4)
    found = [("D", DELETE_COST, last)]
    if fault in (FINE, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role + 1 == FOLLOWS[last] or (role + 1 == SYSTEM and last == START):
            found.append(("K", extra, role + 1))
        found.append(("R", ROLE_COST + extra, FOLLOWS[last]))
    return found


@lru_cache(maxsize=None)
def power(symbol: int, k: int) -> tuple[tuple[int, ...], ...]:
    """Least costs from each last role to each other over 2**k turns like ``symbol``."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][to] for m in range(4)) for to in range(4)) for row in half)
    table = [[NEVER] * 4 for _ in range(4)]
    for start in range(4):
        last = start
        for inserted in range(3):
            for _, cost, to in edits(symbol, last):
                table[start][to] = min(table[start][to], inserted * INSERT_COST + cost)
            last = FOLLOWS[last]
    return tuple(map(tuple, table))


def before(symbol: int, k: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end from each last role ahead of 2**k such turns, from that behind them."""
    return tuple(min(cost + rest for cost, rest in zip(row, after)) for row in power(symbol, k))


@lru_cache(maxsize=100_000)
def unrolled(symbol: int, k: int, last: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits of 2**k such turns, first by letter where several are, and the role then last."""
    if k:
        middle = before(symbol, k - 1, after)
        first, last = unrolled(symbol, k - 1, last, relative(middle))
        second, last = unrolled(symbol, k - 1, last, after)
        return first + second, last
    rest, letters = before(symbol, 0, after), ""
    while True:
        ways = sorted([(letter, cost + after[to], to) for letter, cost, to in edits(symbol, last)]
                      + [("I", INSERT_COST + rest[FOLLOWS[last]], FOLLOWS[last])])
        letter, _, last = next(way for way in ways if way[1] == rest[last])
        letters += letter
        if letter != "I":
            return letters, last


def relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Choices only depend on differences, so equal ones share an entry of the cache."""
    return tuple(cost - min(costs) for cost in costs)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation, given as one symbol a turn."""
    steps = []
    for symbol, run in groupby(turns, lambda turn: BLANK if turn % 4 >= BLANK else turn):
        length = sum(1 for _ in run)
        steps += [(symbol, k) for k in range(length.bit_length()) if length >> k & 1]
    costs = [ENDING]
    for symbol, k in reversed(steps):
        costs.append(before(symbol, k, costs[-1]))
    total, last, letters = costs.pop()[START], START, []
    for symbol, k in steps:
        part, last = unrolled(symbol, k, last, relative(costs.pop()))
        letters.append(part)
    return total, "".join(letters) + "I" * (ENDING[last] // INSERT_COST)


AUDIT_SCHEMA = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def by_conversation(batches: Iterator[pa.RecordBatch], key: str = "conv_id") -> Iterator[tuple[object, bool, dict]]:
    """Slices of sorted batches that lie in one conversation: its id, whether it is new, the columns as lists."""
    previous = object()
    for batch in batches:
        columns = batch.to_pydict()
        ids, start = columns[key], 0
        for value, run in groupby(ids):
            end = start + sum(1 for _ in run)
            yield value, value != previous, {name: column[start:end] for name, column in columns.items()}
            previous, start = value, end


def audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row per conversation of sorted turns; keeps one byte a turn."""
    conversation = None

    def closed() -> dict:
        conv_id, turns, low, high, numbers = conversation
        roles, faults = [turn // 4 for turn in turns], [turn % 4 for turn in turns]
        cost, audit = cheapest_edits(bytes(turns))
        return {"conv_id": conv_id, "gaps": high - low + 1 - numbers if numbers else 0, "blank": faults.count(BLANK),
                "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                "illegal": sum(pair not in LEGAL for pair in zip(roles, roles[1:])), "cost": cost, "audit": audit}

    for conv_id, new, columns in by_conversation(batches):
        if new:
            if conversation:
                yield closed()
            conversation = [conv_id, bytearray(), 0, 0, 0]
        for turn, symbol in zip(columns["turn"], columns["symbol"]):
            if symbol is None:  # the conversation's own row
                continue
            conversation[1].append(symbol)
            if turn is not None:
                if not conversation[4]:
                    conversation[2] = conversation[3] = turn
                    conversation[4] = 1
                elif turn != conversation[3]:
                    conversation[3] = turn
                    conversation[4] += 1
    if conversation:
        yield closed()


def repaired_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each conversation's first row holds its edits; the texts that follow are edited and hashed as they come."""
    conversation = None

    def write(role: str, text: str) -> None:
        if conversation["written"]:
            conversation["hash"].update(b"\n")
        conversation["written"] = True
        conversation["hash"].update(f"{role}:{text}".encode())
        conversation["last"] = INITIALS.find(role[:1]) + 1

    def insert() -> None:
        while conversation["edits"][conversation["at"]:][:1] == "I":
            conversation["at"] += 1
            write(ROLES[FOLLOWS[conversation["last"]]], "")

    def closed() -> dict:
        insert()
        return {**conversation["row"], "repaired_sha256": conversation["hash"].hexdigest()}

    for conv_id, new, columns in by_conversation(batches):
        for i, edited in enumerate(columns["audit"]):
            if edited is not None:
                if conversation:
                    yield closed()
                row = {name: columns[name][i] for name in ("conv_id", *COUNTS, "audit")}
                conversation = {"row": row, "edits": edited, "at": 0, "last": START, "hash": hashlib.sha256(), "written": False}
                continue
            insert()
            letter = conversation["edits"][conversation["at"]]
            conversation["at"] += 1
            if letter != "D":
                write(columns["role"][i] if letter == "K" else ROLES[FOLLOWS[conversation["last"]]], columns["text"][i])
    if conversation:
        yield closed()


def as_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def turn_symbol(first: Column) -> Column:
    """Role initial and first fault of a turn as one number; ``first`` tells that no earlier turn is equal."""
    inked = F.rtrim(F.col("text"), F.lit(" \t\n\u000b\f\r"))
    fault = (F.when(inked == "", BLANK).when(~first, DUPLICATE)
             .when(~F.right(inked, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (place * 4 + fault).cast("int")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and the hash of the repaired text of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go by number,
    those without one first, equal numbers by role and text. A null role or text counts as one space.
    ``conversations`` may name ids (``conv_id``) that are to have a row even without turns: zeros, no
    edits and the hash of an empty text.

    Returns ``conv_id``, ``gaps`` (numbers missing between the first and last turn), ``blank``, ``duplicate``,
    ``truncated`` (each turn's first fault), ``illegal`` (neighbouring roles that don't follow each other),
    ``cost``, ``audit`` (one letter an edit, the first by letter among the cheapest) and ``repaired_sha256``.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    id_type = turns.schema["conv_id"].dataType
    own_text = F.sha2(F.concat_ws(":", "role", "text"), 256)
    turns = turns.withColumn("digest", F.unhex(F.substring(own_text, 1, 32)))
    # An equal turn has an equal digest, so a conversation's turns spread over many windows.
    alike = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    coded = (turns.withColumn("blank_or_not", turn_symbol(F.lit(True)))
             .select("conv_id", "turn", "role", "digest", "blank_or_not")
             .withColumn("first", F.row_number().over(alike) == 1))
    fault = F.col("blank_or_not") % 4
    symbol = F.when(~F.col("first") & (fault != BLANK), F.col("blank_or_not") - fault + DUPLICATE).otherwise(F.col("blank_or_not"))
    coded = coded.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", symbol.alias("symbol"))
    ids = (conversations if conversations is not None else turns).select("conv_id").distinct()
    order = ["conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "digest"]
    audit_arrow = pa.schema([("conv_id", pa_type(id_type)), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())])
    audits = (coded.unionByName(ids.withColumn("kind", F.lit(0)), allowMissingColumns=True)
              .repartition("conv_id").sortWithinPartitions(*order)
              .mapInArrow(lambda batches: as_batches(audit_rows(batches), audit_arrow),
                          AUDIT_SCHEMA.format(id=id_type.simpleString())))
    texts = turns.withColumn("kind", F.lit(1)).unionByName(audits.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    result = audit_arrow.append(pa.field("repaired_sha256", pa.string()))
    return (texts.repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(lambda batches: as_batches(repaired_hashes(batches), result),
                        AUDIT_SCHEMA.format(id=id_type.simpleString()) + ", repaired_sha256 string"))


def pa_type(kind) -> pa.DataType:
    return pa.string() if kind.simpleString() == "string" else pa.int32() if kind.simpleString() == "int" else pa.int64()
