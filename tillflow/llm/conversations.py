"""Repair the turns of conversations at the least cost.

A sound conversation may begin with a system turn; user and assistant then take
turns, and the assistant has the last word. Turns may be kept, given another role or
deleted, and empty ones inserted. Iterative deepening finds the cheapest edits: a
depth-first search tries edits in ASCII order under a rising cost bound and
remembers from which states a budget didn't suffice, so the first path that
succeeds is the cheapest one and, among equals, the first in ASCII order.

Long conversations are searched in blocks of turns, from each state in which the
block before may end, so time and memory grow only in proportion to their length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import work_folder

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What a turn costs that stays although its text breaks off.
CUT_COST = 1
#: Turns that are searched at once.
BLOCK = 16

#: The role that may follow each one; a system turn may only come first.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
_COMPLETE = ("", "a")
_FINE, _CUT, _GONE = ".", "t", "x"  # as a search sees a turn: sound, breaking off, to be deleted


@lru_cache(maxsize=1 << 16)
def cheapest(roles: str, faults: str, begin: str, end: str | None) -> tuple[int, str] | None:
    """Cost and edits of the best way through a block of turns.

    ``roles`` holds each turn's role initial, ``begin`` that of the turn before the
    block. With ``end`` the last turn kept must have this role and no turn is
    inserted after it; with None the conversation ends here and must be complete.
    """
    n = len(roles)
    least = [0] * (n + 1)  # what the turns from here on cost at least
    for i in reversed(range(n)):
        least[i] = least[i + 1] + {_FINE: 0, _CUT: CUT_COST, _GONE: COSTS[DELETE]}[faults[i]]
    failed: dict[tuple[int, str], int] = {}

    def edits(i: int, last: str) -> Iterator[tuple[str, int, int, str]]:
        """Each edit with its cost, the next turn and the role that is now last."""
        follows = FOLLOWS[last]
        if i < n:
            yield DELETE, COSTS[DELETE], i + 1, last
        yield INSERT, COSTS[INSERT], i, follows
        if i < n and faults[i] != _GONE:
            extra = CUT_COST if faults[i] == _CUT else 0
            if roles[i] == follows or roles[i] == "s" and not last:
                yield KEEP, COSTS[KEEP] + extra, i + 1, roles[i]
            yield REROLE, COSTS[REROLE] + extra, i + 1, follows

    def search(i: int, last: str, budget: int) -> str | None:
        if i == n and (last in _COMPLETE if end is None else last == end):
            return ""
        if i == n and end is not None or least[i] > budget or failed.get((i, last), -1) >= budget:
            return None
        for edit, cost, to, role in edits(i, last):
            if cost <= budget and (rest := search(to, role, budget - cost)) is not None:
                return edit + rest
        failed[i, last] = budget
        return None

    # Deleting all turns and inserting two is always enough to end a conversation.
    for bound in range(least[0], COSTS[DELETE] * n + 2 * COSTS[INSERT] + 1):
        if (found := search(0, begin, bound)) is not None:
            return bound, found
    return None


class Repair:
    """The best edits so far for each role that may be last, block by block."""

    def __init__(self):
        # Cost, rank in ASCII order, and edits as a chain of blocks.
        self.ways = {"": (0, 0, None)}

    def add(self, roles: str, faults: str, last: bool) -> None:
        found: dict = {}
        for begin, (cost, rank, chain) in self.ways.items():
            for end in (None,) if last else ("", "s", "u", "a"):
                if way := cheapest(roles, faults, begin, end):
                    # No way's edits begin with all of another's, so ranks order what follows them too.
                    key = (cost + way[0], rank, way[1])
                    if end not in found or key < found[end][0]:
                        found[end] = key, (chain, way[1])
        ranks = {x[0][1:]: k for k, x in enumerate(sorted(found.values(), key=lambda x: x[0][1:]))}
        self.ways = {end: (key[0], ranks[key[1:]], chain) for end, (key, chain) in found.items()}

    def result(self) -> tuple[int, str]:
        (cost, _, chain), = self.ways.values()
        parts = []
        while chain:
            chain, part = chain
            parts.append(part)
        return cost, "".join(reversed(parts))


_TURN = "conv_id {0}, at long, step int, edit string, role string, cost long, audit string"


def _repaired(batches):
    """Turns of sound conversations, and for each conversation a row with its cost and audit."""
    kind, out = None, []

    def rows(conv: object, repair: Repair, roles: str, faults: str) -> Iterator[tuple]:
        repair.add(roles, faults, last=True)
        cost, audit = repair.result()
        last, at, step = "", 1, 0
        for edit in audit:
            if edit in (INSERT, REROLE):
                last = FOLLOWS[last]
                yield conv, at, step, edit, ROLES[last], None, None
            elif edit == KEEP:
                last = initials[at - 1]
                yield conv, at, step, edit, None, None, None
            at, step = (at, step + 1) if edit == INSERT else (at + 1, 0)
        yield conv, None, None, None, None, cost, audit

    def batch() -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 7
        kinds = (kind, pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.string())
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["conv_id", "at", "step", "edit", "role", "cost", "audit"])

    now, repair, roles, faults, initials = None, None, "", "", bytearray()
    for given in batches:
        kind = given.schema.field("conv_id").type
        for conv, at, role, fault in zip(*(given.column(c).to_pylist() for c in ("conv_id", "at", "initial", "fault"))):
            if at == 1:
                if repair:
                    for row in rows(now, repair, roles, faults):
                        out.append(row)
                        if len(out) >= 10_000:
                            yield batch()
                now, repair, roles, faults, initials = conv, Repair(), "", "", []
            if len(roles) == BLOCK:
                repair.add(roles, faults, last=False)
                roles = faults = ""
            roles, faults = roles + role, faults + fault
            initials.append(role)
    if repair:
        out.extend(rows(now, repair, roles, faults))
        yield batch()


def _digests(batches):
    """SHA-256 of each conversation's lines; they come in order and are never held together."""
    now, sums, out, kind = None, None, [], None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, first, line in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "first", "line"))):
            if first:
                if sums:
                    out.append((now, sums.hexdigest()))
                now, sums = conv, hashlib.sha256(line.encode())
            else:
                sums.update(b"\n" + line.encode())
    if sums:
        out.append((now, sums.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], kind), pa.array([x[1] for x in out], pa.string())],
                                         names=["conv_id", "repaired_sha256"])


def _with(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """``left`` with the other columns of ``right``, where there are equal keys; null equals null."""
    right = right.withColumnsRenamed({k: f"{k}_right" for k in keys})
    on = F.lit(True)
    for k in keys:
        on &= F.col(k).eqNullSafe(F.col(f"{k}_right"))
    return left.join(right, on, "left").drop(*[f"{k}_right" for k in keys])


def number_turns(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns (``at`` from 1) and name each one's first fault.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role
    or text is one space. A fault is ``blank`` (white space only), ``duplicate`` (role
    and text were there before), ``truncated`` (doesn't end with ``.``, ``!`` or ``?``) or null.
    """
    folder = work_folder(turns.sparkSession, "turns")
    space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    (turns.select("conv_id", "turn", space("role"), space("text")).withColumn("at", F.row_number().over(order).cast("long"))
     .write.parquet(f"{folder}/turns"))
    turns = turns.sparkSession.read.parquet(f"{folder}/turns")
    # Only digests of the texts are dealt out to find repeated ones.
    turns = turns.withColumn("both", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    first = turns.groupBy("conv_id", "both").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return _with(turns, first, "conv_id", "both").withColumn("fault", fault).drop("both", "first")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report on each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows without a ``conv_id`` are one conversation. Equal rows are duplicates.

    Repaired turns have ``conv_id``, ``at`` and ``step`` (their order), ``edit``, ``role`` and
    ``text``. The report has ``conv_id``, ``gaps`` (numbers missing among its turns),
    the turns that are ``blank``, ``duplicate`` or ``truncated``, the ``illegal`` pairs of
    neighbouring roles, and the repair's ``cost`` and ``audit`` (initials of all edits in order).
    """
    spark, folder = turns.sparkSession, work_folder(turns.sparkSession, "repair")
    number_turns(turns).write.parquet(f"{folder}/numbered")
    turns = spark.read.parquet(f"{folder}/numbered")

    initial = F.substring("role", 1, 1)
    seen_as = (F.when(F.col("fault").isin("blank", "duplicate"), _GONE).when(F.col("fault") == "truncated", _CUT).otherwise(_FINE))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    # A conversation's turns pass through one task in order, as three short columns.
    kind = turns.schema["conv_id"].dataType.simpleString()
    (turns.select("conv_id", "at", known.alias("initial"), seen_as.alias("fault"))
     .repartition("conv_id").sortWithinPartitions("conv_id", "at")
     .mapInArrow(_repaired, _TURN.format(kind)).write.parquet(f"{folder}/edits"))
    edits = spark.read.parquet(f"{folder}/edits")

    kept = edits.where("edit IS NOT NULL").select("conv_id", "at", "step", "edit", F.col("role").alias("new_role"))
    repaired = _with(kept, turns.select("conv_id", "at", "role", "text"), "conv_id", "at").select(
        "conv_id", "at", "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"))

    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("at"))
    pairs = turns.select("conv_id", "turn", "fault", F.concat(before, initial).alias("pair"))
    count = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    counts = pairs.groupBy("conv_id", "turn").agg(
        *[count(name) for name in ("blank", "duplicate", "truncated")],
        F.count(F.when(~F.col("pair").isin("su", "ua", "au"), 1)).alias("illegal")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")])
    audits = edits.where("edit IS NULL").select("conv_id", "cost", "audit")
    return repaired, _with(counts, audits, "conv_id")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair`'s report on every ``conv_id`` in ``conversations``, with
    ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

    A conversation without turns has zeros, an empty audit and the digest of nothing.
    """
    repaired, report = repair(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    first = F.row_number().over(Window.partitionBy("conv_id").orderBy("at", "step")) == 1
    digests = (repaired.select("conv_id", "at", "step", F.concat_ws(":", "role", "text").alias("line")).withColumn("first", first)
               .sortWithinPartitions("conv_id", "at", "step").mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string"))
    out = _with(_with(conversations.select("conv_id").distinct(), report, "conv_id"), digests, "conv_id")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return out.fillna(0, report.columns[1:-1]).fillna(nothing)
