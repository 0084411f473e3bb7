"""Repair of damaged conversations with the cheapest edits, and an audit that names each edit.

A sound conversation has an optional system turn, then pairs of a user's and an assistant's turn. Turns may be kept, given the role that
fits, or deleted, and empty turns may be inserted. Blank turns and those seen before must go; keeping a turn that breaks off costs extra.
Of equally cheap repairs, the one whose audit (the edits' initials) comes first in ASCII order is taken.

The cheapest repairs are found turn by turn, one for each state that a conversation can be in. Their audits share
prefixes, so they are kept as linked nodes: each node knows its last edit, the node before, one ancestor further
back, and a rolling hash of its whole audit. Two audits of equal cost are compared at their first difference, which the hashes
find in a logarithmic number of steps. Equal hashes of different nodes are checked edit by edit.

The audits need neither texts nor names of turns, only a byte for each. A second pass reads the texts in order and applies the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.work_tables import partitions, write_table

SEPARATORS = " \t\n\x0b\x0c\r"
COSTS = {"keep": 0, "reassign": 3, "delete": 4, "insert": 3, "broken": 3}
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with
NEVER = 1 << 60
PRIME, FACTOR = (1 << 61) - 1, 0x1F3D5B79A2C4E68
# A turn's mark: its role's initial (or another letter), in upper case if the text breaks off; or the fault for which it must go.
BLANK, REPEATED = "!", "="
SHORT, REMEMBERED = 64, 100_000  # so many audits of conversations up to this length are remembered


class Node:
    """The last edit of an audit, linked to those before."""

    __slots__ = ("edit", "before", "far", "depth", "name")

    def __init__(self, edit: str, before: Node | None):
        self.edit, self.before = edit, before
        if before is None:
            self.far, self.depth, self.name = self, 0, 0
            return
        self.depth, self.name = before.depth + 1, (before.name * FACTOR + ord(edit)) % PRIME
        # Ancestors at binary distances, one for each node: two equal leaps in a row are joined to a longer one.
        near = before.far
        self.far = near.far if before.depth - near.depth == near.depth - near.far.depth else before

    def ancestor(self, depth: int) -> Node:
        node = self
        while node.depth > depth:
            node = node.far if node.far.depth >= depth else node.before
        return node

    def audit(self) -> str:
        edits, node = [], self
        while node.before is not None:
            edits.append(node.edit)
            node = node.before
        return "".join(reversed(edits))


def _equal(a: Node, b: Node) -> bool:
    """Whether two audits of equal length are the same; hashes alone only prove that they are not."""
    if a.name != b.name:
        return False
    while a is not b:
        if a.edit != b.edit:
            return False
        a, b = a.before, b.before
    return True


def comes_first(a: Node, b: Node) -> bool:
    """Whether audit ``a`` stands before audit ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.ancestor(depth), b.ancestor(depth)
    if _equal(x, y):
        return a.depth < b.depth
    while not _equal(x.before, y.before):
        x, y = (x.before, y.before) if _equal(x.far, y.far) else (x.far, y.far)
    return x.edit < y.edit


def cheapest_repair(marks: str) -> tuple[int, str]:
    """(cost, audit) of the best repair of a conversation, given a mark for each of its turns."""
    costs, nodes = [0, NEVER, NEVER, NEVER], [Node("", None), None, None, None]

    def offer(state: int, cost: int, edit: str, before: Node) -> None:
        if cost > best[state] or cost >= NEVER:
            return
        node = Node(edit, before)
        if cost < best[state] or comes_first(node, found[state]):
            best[state], found[state] = cost, node

    def insert() -> None:
        for state in (START, SYSTEM, ASSISTANT):
            offer(USER, best[state] + COSTS["insert"], "I", found[state])
        offer(ASSISTANT, best[USER] + COSTS["insert"], "I", found[USER])

    best, found = costs, nodes
    insert()
    for mark in marks:
        costs, nodes = best, found
        best, found = [NEVER] * 4, [None] * 4
        for state in range(4):
            offer(state, costs[state] + COSTS["delete"], "D", nodes[state])
        if mark not in (BLANK, REPEATED):
            extra, role = COSTS["broken"] * mark.isupper(), mark.lower()
            if role == "s":
                offer(SYSTEM, costs[START] + COSTS["keep"] + extra, "K", nodes[START])
            for state in range(4):
                fitting, initial = (ASSISTANT, "a") if state == USER else (USER, "u")
                if role == initial:
                    offer(fitting, costs[state] + COSTS["keep"] + extra, "K", nodes[state])
                offer(fitting, costs[state] + COSTS["reassign"] + extra, "R", nodes[state])
        insert()
    if best[START] != best[ASSISTANT]:
        state = START if best[START] < best[ASSISTANT] else ASSISTANT
    else:
        state = START if comes_first(found[START], found[ASSISTANT]) else ASSISTANT
    return best[state], found[state].audit()


def _runs(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first row, end row) of each run of equal values."""
    edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
    yield from zip(edges[:-1], edges[1:]) if len(ids) else ()


AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Conversation:
    """What is known of a conversation while its turns go by: their marks, and which numbers they have."""

    def __init__(self, conv_id: int):
        self.conv_id, self.marks, self.lowest, self.highest, self.numbers = conv_id, [], None, None, 0

    def add(self, marks: list[str], turns: np.ndarray) -> None:
        self.marks.append("".join(marks))
        if len(turns):
            self.numbers += int((turns[1:] != turns[:-1]).sum()) + (self.highest != turns[0])
            self.lowest, self.highest = turns[0] if self.lowest is None else self.lowest, turns[-1]

    def row(self, known: dict[str, tuple[int, str]]) -> tuple:
        marks = "".join(self.marks)
        faults, roles = marks[0::2], marks[1::2]
        gaps = int(self.highest) - int(self.lowest) + 1 - self.numbers if self.numbers else 0
        legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))  # no such pair overlaps its like
        found = known.get(faults) or cheapest_repair(faults)
        if len(faults) <= SHORT and len(known) < REMEMBERED:
            known[faults] = found
        return (self.conv_id, gaps, faults.count(BLANK), faults.count(REPEATED), sum(map(str.isupper, faults)), len(roles) - 1 - legal, *found)


def _audits(batches):
    """One row for each conversation; its turns follow one another, also from batch to batch."""
    current, known = None, {}
    kinds = [pa.int64()] * 7 + [pa.string()]
    names = [field.split()[0] for field in AUDIT.split(", ")]

    def table(done: list[_Conversation]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*(c.row(known) for c in done)), kinds)], names)

    for batch in batches:
        done, ids, marks, turns = [], batch.column("conv_id").to_numpy(), batch.column("marks").to_pylist(), batch.column("turn")
        for first, end in _runs(ids):
            if current is None or current.conv_id != ids[first]:
                if current is not None:
                    done.append(current)
                current = _Conversation(int(ids[first]))
            current.add(marks[first:end], turns.slice(first, end - first).drop_null().to_numpy())
        if done:
            yield table(done)
    if current is not None:
        yield table([current])


def _turns(rows: DataFrame) -> DataFrame:
    """Turns with nulls as one space, and a name for the order of turns that share a number."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    return rows.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                                    role.alias("role"), text.alias("text"), F.md5(text).alias("name"))


def audit_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: gaps between turn numbers, faults by kind, pairs of roles that don't follow each other, cost and audit.

    ``rows`` has (conv_id, turn, role, text); turns go in order of number, nulls first, and those of one number in order of role and a hash
    of their text. A null role or text counts as one space. A turn has one fault at most: it is ``blank``, the ``duplicate`` of an earlier
    turn, or ``truncated``, without a closing mark. Rows without a conversation are left out, as are other columns. An audit is one value,
    so the length of a conversation is bounded by that of a string.
    """
    visible = F.rtrim(F.col("text"), F.lit(SEPARATORS))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    mark = F.when(visible == "", BLANK).when(F.substring(visible, -1, 1).isin(".", "!", "?"), letter).otherwise(F.upper(letter))
    # Dealt by conversation once, without the texts; turns are compared and ordered inside the parts.
    small = (_turns(rows).select("conv_id", "turn", "role", "name", mark.alias("mark"), letter.alias("letter"))
             .repartition(partitions(rows.sparkSession), "conv_id"))
    same = Window.partitionBy("conv_id", "role", "name").orderBy("turn")
    ordered = small.withColumn("copy", F.row_number().over(same)).sortWithinPartitions("conv_id", "turn", "role", "name", "copy")
    fault = F.when((F.col("copy") > 1) & (F.col("mark") != BLANK), REPEATED).otherwise(F.col("mark"))
    return ordered.select("conv_id", "turn", F.concat(fault, "letter").alias("marks")).mapInArrow(_audits, AUDIT)


REPAIRED = "conv_id long, position long, edit string, role string, text string"


def _apply(batches):
    """Follow each conversation's audit, which comes before its turns."""
    audit, at, last, position = "", 0, "", 0
    for batch in batches:
        out = []
        for conv_id, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if edits is not None:
                audit, at, last, position = edits, 0, "", 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    if edit == "R":
                        role = "assistant" if last == "u" else "user"
                    out.append((conv_id, position, edit, role, text))
                    last, position = role[:1], position + 1
            while audit[at:at + 1] == "I":
                role = "assistant" if last == "u" else "user"
                out.append((conv_id, position, "I", role, ""))
                last, position, at = role[:1], position + 1, at + 1
        if out:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)],
                                             ["conv_id", "position", "edit", "role", "text"])


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, with the edit that each came by: (K)eep, (R)eassign or (I)nsert.

    ``audits`` is what ``audit_conversations`` gives for the same ``rows``. Each conversation's turns follow one another in the result, within
    one part. They go by one at a time, so memory doesn't grow with a conversation's texts.
    """
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    everything = turns.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    return (everything.repartition(partitions(rows.sparkSession), "conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "name").mapInArrow(_apply, REPAIRED))


def _digest(batches):
    current, digest = None, None
    names = ["conv_id", "repaired_sha256"]
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names)


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of each of ``conversations`` and the SHA-256 of its repaired turns, as lines of ``role:text``.

    A conversation without rows has no faults, an empty audit and the digest of an empty text.
    """
    audits = write_table(audit_conversations(rows), "audits")
    digests = repair_conversations(rows, audits).mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
    nothing = {name: 0 for name in audits.columns[1:-1]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return listed.join(audits, "conv_id", "left").join(digests, "conv_id", "left").fillna(nothing)
