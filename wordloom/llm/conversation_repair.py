"""Repair of damaged chat conversations by the cheapest edits.

A well-formed conversation alternates ``user`` and ``assistant``, ends with an
``assistant`` turn and may open with one ``system`` turn.  Every row is kept
(K), given the role that fits (R) or deleted (D), and empty turns may be
inserted (I).  The letters in order are the conversation's audit.

The cheapest audit is a shortest path through an acyclic graph whose nodes are
a row and what the conversation ended with so far.  A path's weight is one
integer: its high digits hold the cost, its low octal digits the letters, first
letter highest, zeros behind the last.  The least integer is therefore the
cheapest audit and, of several, the first in ASCII order.

Rows are numbered in order over the whole table, so a conversation may span
many tasks.  Only two letters a row, role and fault, meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.plan import with_global_seq

RETITLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# What the conversation so far ends with ("" is its beginning), by the roles that may come next.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_LETTERS = "DIKR"
_OCTAL = str.maketrans("1234", _LETTERS)
EDITS = "cost bigint, audit string, turns array<struct<row:bigint,role:string>>"
# Rows whose letters share one integer; beyond that, ranks stand for the letters before.
CHUNK_ROWS = 512


def _row_edits(role: str, fault: str) -> Iterator[tuple[str, str, int, str]]:
    """``before, after, cost, letter`` of everything that can be done with a row."""
    for end, following in _NEXT.items():
        yield end, end, DELETE, "D"
        if fault in "bd":
            continue
        extra = TRUNCATED if fault == "t" else 0
        if role in following:
            yield end, role, extra, "K"
        for new in following.replace("s", ""):
            yield end, new, RETITLE + extra, "R"


_ROW_EDITS = {role + fault: list(_row_edits(role, fault)) for role in "sua?" for fault in "bdt."}
_INSERTIONS = [(end, new, INSERT, "I") for end, following in _NEXT.items() for new in following.replace("s", "")]


def cheapest_edits(roles: str, faults: str, chunk_rows: int = CHUNK_ROWS) -> tuple[int, str]:
    """The least cost and its audit for rows given by role initials and faults.

    A fault is ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) or ``.``;
    initials other than ``s``, ``u`` and ``a`` are ``?``.  Two paths to a node
    are never the beginning of one another, since each ends with a row, so the
    order found within a chunk holds whatever follows.
    """
    rows = [r + f for r, f in zip(roles, faults)]
    entries = [("", 0)]  # states and costs before the chunk, in the order of their audits
    chunks = []
    for start in range(0, max(len(rows), 1), chunk_rows):
        chunk = rows[start:start + chunk_rows]
        digits = 3 * len(chunk) + 2
        cost_unit = 1 << 3 * digits + 2  # above the letters and the rank of what came before
        best = {end: (cost * cost_unit + (rank << 3 * digits), digits) for rank, (end, cost) in enumerate(entries)}

        def follow(edits: list, found: dict) -> dict:
            for before, after, cost, letter in edits:
                if before in best:
                    weight, free = best[before]
                    weight += cost * cost_unit + (_LETTERS.index(letter) + 1 << 3 * (free - 1))
                    if after not in found or weight < found[after][0]:
                        found[after] = weight, free - 1
            return found

        for row in chunk:
            best = follow(_INSERTIONS, dict(best))
            best = follow(_INSERTIONS, dict(best))  # a user and an assistant turn
            best = follow(_ROW_EDITS[row], {})
        if start + chunk_rows >= len(rows):
            best = follow(_INSERTIONS, dict(best))
            best = follow(_INSERTIONS, dict(best))
            best = {end: best[end] for end in _ENDS if end in best}
        came_from = [end for end, _ in entries]
        order = sorted(best, key=lambda end: best[end][0] % cost_unit)
        entries = [(end, best[end][0] // cost_unit) for end in order]
        chunks.append({end: (came_from[weight % cost_unit >> 3 * digits],
                             f"{weight % (1 << 3 * digits):0{digits}o}".rstrip("0").translate(_OCTAL))
                       for end, (weight, _) in best.items()})
    cost = min(cost for _, cost in entries)
    end = next(end for end, c in entries if c == cost)
    parts = []
    for chunk in reversed(chunks):
        end, letters = chunk[end]
        parts.append(letters)
    return cost, "".join(reversed(parts))


def edited_turns(roles: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The repaired turns: the row each comes from (none if inserted) and its new role (none if kept)."""
    turns, row, end = [], 0, ""
    for letter in audit:
        if letter in "IR":
            end = "a" if end == "u" else "u"
            turns.append((row if letter == "R" else None, ROLES[end]))
        elif letter == "K":
            end = roles[row]
            turns.append((row, None))
        row += letter != "I"
    return turns


def _edits(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    known, out = {}, []
    for key in zip(roles, faults):
        if key not in known:
            cost, audit = cheapest_edits(*key)
            known[key] = cost, audit, [{"row": row, "role": role} for row, role in edited_turns(key[0], audit)]
        out.append(known[key])
    return pd.DataFrame(out, columns=["cost", "audit", "turns"])


def numbered_rows(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place``: all rows numbered by conversation and turn.

    Null turns come first; rows of one turn are ordered by role and text.  Null
    roles and texts are empty.
    """
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("_row"))
    return with_global_seq(rows, ["conv_id", "turn", "role", "text", "_row"], "place").drop("_row")


def assessed(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``numbered_rows``: its faults and its cheapest repair.

    ``gaps`` counts turn numbers missing between the least and the largest;
    ``blank``, ``duplicate`` and ``truncated`` count each row's first fault;
    ``illegal`` counts neighbours whose roles can't follow each other.
    ``first_place`` and ``turns`` say which rows the repaired turns come from.
    """
    firsts = rows.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    text, initial = F.rtrim("text", F.lit(BLANKS)), F.substring("role", 1, 1)
    fault = (F.when(text == "", "b").when(F.col("first").isNull(), "d")
             .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "t").otherwise("."))
    letters = rows.join(firsts, "place", "left").select(
        "conv_id", "turn", F.struct("place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"),
                                    fault.alias("fault")).alias("row"))
    turns = letters.groupBy("conv_id", "turn").agg(F.collect_list("row").alias("rows"))
    whole = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        F.sort_array(F.flatten(F.collect_list("rows"))).alias("rows"))
    strings = whole.select("conv_id", "gaps", F.col("rows")[0]["place"].alias("first_place"),
                           F.array_join("rows.role", "").alias("roles"), F.array_join("rows.fault", "").alias("faults"))
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern)).cast("bigint")
    return strings.withColumn("edits", F.pandas_udf(_edits, EDITS)("roles", "faults")).select(
        "conv_id", "gaps", count("faults", "b").alias("blank"), count("faults", "d").alias("duplicate"),
        count("faults", "t").alias("truncated"),
        (F.length("roles") - 1 - count("roles", "s(?=u)|u(?=a)|a(?=u)")).alias("illegal"),
        "edits.cost", "edits.audit", "first_place", "edits.turns")


def repaired(rows: DataFrame, assessments: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the repaired conversations, one row per turn."""
    turns = assessments.select("conv_id", "first_place", F.posexplode("turns").alias("position", "t")).select(
        "conv_id", "position", (F.col("first_place") + F.col("t.row")).alias("place"), F.col("t.role").alias("new_role"))
    return turns.join(rows.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` over each conversation's ``role:text`` lines, joined by newlines.

    A digest needs its rows in order, so they stream through one task, which
    holds no more than a batch of them.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], schema=schema)
                done = []
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    lines = turns.select(F.col("conv_id").cast("bigint"), "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
            .mapInArrow(read, "conv_id bigint, sha256 string"))
