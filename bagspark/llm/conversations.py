"""Repair of chat conversations at least cost.

A sound conversation is an optional system turn and then user and assistant in
turns, ending with the assistant.  Each turn may be kept, given another role or
deleted, and empty turns may be inserted; every edit has a cost.

A table of costs, filled from the last turn backwards, tells which edits lie on
a cheapest repair.  These edits link the states between turns.  Prefix doubling
ranks the states by the audit that follows them, of one edit, then two, four
and so on, while the links double their reach.  The ranks tell which
conversations have the same least audit, and the doubled links lead along it.
Whole batches of conversations are worked on at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagspark.llm.words import WHITE_SPACE

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: States between turns: at the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state that a user or assistant turn leads to, whichever is due.
DUE = np.array([USER, USER, ASSISTANT, USER])
#: The state that keeping a turn leads to, by its role's initial (s, u, a, other) and the state before; 4 where it may not stand.
KEPT = np.array([[SYSTEM, 4, 4, 4], [USER, USER, 4, USER], [4, 4, ASSISTANT, 4], [4, 4, 4, 4]])
FINE, BLANK, DUPLICATE, CUT = range(4)
#: Edits in the order of their letters, after the end of an audit.
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
NEVER = 1 << 40

ORDER = ("turn_order", "role", "text_hash")


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with what orders them: turn (null first), then role and a hash of the text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn_order"), role.alias("role"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _costs(first: np.ndarray, counts: np.ndarray, role: np.ndarray, fault: np.ndarray) -> np.ndarray:
    """The least cost from each state before each turn, and after the last one, to the end of its conversation."""
    ends = first + counts
    costs = np.empty((int(counts.sum()) + len(counts), 4), np.int64)
    costs[ends] = 0, 2 * INSERT, INSERT, 0
    for back in range(1, int(counts.max(initial=0)) + 1):
        at = ends[counts >= back] - back
        found = _edits(at, costs, role, fault).min(axis=0)
        for _ in range(2):  # No cheapest repair inserts more than two turns in a row.
            found = np.minimum(found, INSERT + found[:, DUE])
        costs[at] = found
    return costs


def _edits(at: np.ndarray, costs: np.ndarray, role: np.ndarray, fault: np.ndarray) -> np.ndarray:
    """What deleting, keeping and reroling the turns ``at`` costs to the end, from each state."""
    after = np.concatenate((costs[at + 1], np.full((len(at), 1), NEVER)), axis=1)
    stays = np.where((fault[at] == BLANK) | (fault[at] == DUPLICATE), NEVER, TRUNCATED * (fault[at] == CUT))[:, None]
    return np.stack((DELETE + after[:, :4], stays + np.take_along_axis(after, KEPT[role[at]], 1), stays + REROLE + after[:, DUE]))


def least_audits(counts: np.ndarray, role: np.ndarray, fault: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The cost of repairing each conversation and the first in ASCII order of its cheapest audits.

    ``counts`` has the conversations' numbers of turns, ``role`` and ``fault``
    those of each turn.
    """
    n = len(counts)
    if not n:
        return np.zeros(0, np.int64), []
    first = np.concatenate(([0], np.cumsum(counts + 1)[:-1]))
    places = np.arange(len(role)) + np.repeat(np.arange(n), counts)
    own_role, own_fault = np.zeros(len(role) + n, np.int64), np.zeros(len(role) + n, np.int64)
    own_role[places], own_fault[places] = role, fault
    costs = _costs(first, counts, own_role, own_fault)

    # Each state has at most one optimal edit of a letter, so the least letter decides where its link leads.
    states = np.arange(costs.size).reshape(costs.shape)
    due = states[:, DUE]
    letter, link = np.where(costs == INSERT + costs[:, DUE], 2, 0), np.where(costs == INSERT + costs[:, DUE], due, states)
    delete, keep, rerole = _edits(places, costs, own_role, own_fault) == costs[places]
    chosen = np.select([delete, letter[places] > 0, keep, rerole], [1, 2, 3, 4])
    below = states[places + 1]
    kept = np.take_along_axis(np.concatenate((below, below[:, :1]), axis=1), KEPT[own_role[places]], 1)
    letter[places], link[places] = chosen, np.select([chosen == 1, chosen == 2, chosen == 3], [below, due[places], kept], below[:, DUE])

    rank, links = letter.ravel(), [link.ravel()]
    while True:
        rank = np.unique(rank * np.int64(rank.max() + 1) + rank[links[-1]], return_inverse=True)[1]
        if np.array_equal(further := links[-1][links[-1]], links[-1]):
            break
        links.append(further)

    starts = first * 4 + START
    _, one, alike = np.unique(rank[starts], return_index=True, return_inverse=True)
    passed = np.zeros(costs.size, bool)
    passed[starts[one]] = True
    for link in reversed(links):
        passed[link[passed]] = True
    path = np.flatnonzero(passed & (letter.ravel() > 0))
    path = path[np.lexsort((-costs.ravel()[path], path // 4))]
    text = LETTERS[letter.ravel()[path]].tobytes()
    ends = np.searchsorted(path // 4, first + counts, side="right")
    begins = np.searchsorted(path // 4, first)
    audits = [text[begins[i]:ends[i]] for i in one]
    return costs.ravel()[starts], [audits[k] for k in alike]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and audit of each conversation from its turns' roles, faults and hashes."""
    for batch in batches:
        turns = batch.column("turns")
        counts = np.diff(turns.offsets.to_numpy())
        role, fault, hashes = (turns.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("initial", "fault", "same"))
        own, fault = np.repeat(np.arange(len(counts)), counts), fault.copy()
        order = np.lexsort((np.arange(len(own)), hashes, own))
        again = order[1:][(hashes[order][1:] == hashes[order][:-1]) & (own[order][1:] == own[order][:-1])]
        fault[again] = np.where(fault[again] == BLANK, BLANK, DUPLICATE)
        costs, audits = least_audits(counts, role, fault)
        follows = np.isin(role[:-1] * 4 + role[1:], (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1)) | (own[:-1] != own[1:])
        count = lambda places: pa.array(np.bincount(own[places], minlength=len(counts)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *[count(fault == k) for k in (BLANK, DUPLICATE, CUT)], count(np.flatnonzero(~follows)), pa.array(costs), pa.array([a.decode() for a in audits], pa.string())],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how to repair it at least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns per
    conversation ``gaps`` (turn numbers missing between the first and the last),
    the turns that are ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no sentence end), each by its first fault, ``illegal``
    (adjacent roles that may not follow each other), the ``cost`` of the
    repair, and its ``audit``: K for a turn kept, R for another role, D for a
    turn deleted and I for an empty one inserted.

    Null roles and texts are empty.  Null turns come first, and turns with one
    number are ordered by role and text.  An audit is one value, so a
    conversation's turns meet in one row, but only as three small numbers each.
    """
    space = "".join(f"\\x{b:02x}" for b in WHITE_SPACE)
    fault = F.when(~F.col("text").rlike(f"[^{space}]"), BLANK).when(~F.col("text").rlike(f"[.!?][{space}]*\\z"), CUT).otherwise(FINE)
    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    listed = _ordered(turns).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        *ORDER, initial.cast("long").alias("initial"), fault.cast("long").alias("fault"), F.xxhash64("role", "text").alias("same")))).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn_order", lambda t: t != -(1 << 63)))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    small = F.transform("turns", lambda t: F.struct(t["initial"].alias("initial"), t["fault"].alias("fault"), t["same"].alias("same")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return listed.select("conv_id", gaps.alias("gaps"), small.alias("turns")).mapInArrow(
        _plan, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit comes first, then its turns in order; whatever is inserted goes before the turn that follows."""
    edits, state, n = iter(""), START, 0
    for batch in batches:
        out: list[tuple] = []

        def add(conv, role, text):
            nonlocal n
            out.append((conv, n, role, text))
            n += 1

        for conv, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
            if not is_turn:
                # Inserts at the end have no turn to wait for, so they are led by how the audit ends.
                body = text.rstrip("I")
                edits, state, n, rest = iter(body), START, 0, len(text) - len(body)
                left = sum(e != "I" for e in body)
            else:
                while (edit := next(edits)) == "I":
                    state = int(DUE[state])
                    add(conv, ROLES[state], "")
                left -= 1
                if edit == "K":
                    state = int(KEPT["sua".find(role[:1]), state])
                    add(conv, role, text)
                elif edit == "R":
                    state = int(DUE[state])
                    add(conv, ROLES[state], text)
            if not left:
                for _ in range(rest):
                    state = int(DUE[state])
                    add(conv, ROLES[state], "")
        columns = list(zip(*out, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field("conv_id").type), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                                         ["conv_id", "turn", "role", "text"])


def apply_repairs(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired turns of every conversation, numbered from 0, by the plan of :func:`plan_repairs`.

    Rows come conversation by conversation, in order.  Tasks read them as a
    stream, so a very long conversation needs no more memory than a short one.
    """
    own = _ordered(turns).withColumn("is_turn", F.lit(True))
    audits = plan.select("conv_id", F.lit(None).cast("long").alias("turn_order"), F.lit("").alias("role"), F.lit(None).cast("long").alias("text_hash"),
                         F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (own.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER)
            .mapInArrow(_apply, f"conv_id {kind}, turn long, role string, text string"))


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, running, kind, done = None, None, None, []
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if running is None or conv != current:
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = conv, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:{text}".encode())
        if done:
            yield _digests(done, kind)
            done = []
    if running is not None:
        yield _digests([(current, running.hexdigest())], kind)


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    conv, digest = zip(*done, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(conv, kind), pa.array(digest)], ["conv_id", "repaired_sha256"])


def fingerprints(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines of ``role:text``; takes the result of :func:`apply_repairs` as it is."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_hash, f"conv_id {kind}, repaired_sha256 string")
