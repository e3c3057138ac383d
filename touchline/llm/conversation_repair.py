"""Conversations brought into a regular order of roles at the least cost, with an account of every edit.

Each row gets a letter for its role and its fault, so a conversation is a short signature,
and very many conversations share few of them. From the end on, equal rests of signatures
are one node of an automaton (a DAWG: every node is a letter and the node after it). For a
node and a state of the role grammar, the cheapest way to the end is the same in every
conversation, so it is computed once: the edit, its cost, and the node and state it leads to.

Spark sorts the distinct signatures by their reversal. Those that share a rest then follow
each other, and a task keeps only the nodes from the current signature to its end: it walks
the whole automaton and never holds more than one path of it.

Roles must come out as nothing, or as an optional system row followed by pairs of user and
assistant. A row may be kept, given the role user or assistant, or deleted, and rows without
text may be inserted. Blank and repeated rows must be deleted; keeping a truncated one costs extra.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.ordering import running_sums
from touchline.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Rows of a conversation whose letters are put together at a time.
CHUNK = 1 << 16
WHITE_SPACE = " \t\n\x0b\f\r"

# States of the grammar: nothing yet, after the system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that the next user or assistant row leads to, and the state after a kept row, by role initial.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: What may be done from one state on: (cost to the end, edit, state after it).
Choice = tuple[int, str, int]

PLAN_SCHEMA = ("signature string, cost long, audit string, "
               "edits array<struct<position: long, place: long, edit: string, role: string>>")
_EDIT = pa.struct([("position", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
_PLAN = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(_EDIT))])


def with_inserts(choices: list[Choice | None]) -> tuple[Choice, ...]:
    """The best choice of each state, once inserting a row is allowed too.

    All choices of a state begin with different edits, so among equally cheap ones the edit that
    sorts first gives the audit that sorts first. More than two inserts in a row never help.
    """
    best = list(choices)
    for _ in range(3):
        for state in (USER, ASSISTANT, START, SYSTEM):
            after = best[NEXT[state]]
            if after is not None:
                insert = (after[0] + INSERT, "I", NEXT[state])
                best[state] = insert if choices[state] is None else min(choices[state], insert)
    return tuple(best)


END = with_inserts([(0, "", START), None, None, (0, "", ASSISTANT)])


def node_before(letter: str, rest: tuple[Choice, ...]) -> tuple[Choice, ...]:
    """Best choices at a row with this letter, given those of the rows after it.

    Letters are role initials, upper-case if the row is truncated; x stands for any other role, and
    d for a row that must be deleted.
    """
    choices: list[Choice] = []
    for state in range(4):
        found = [(rest[state][0] + DELETE, "D", state)]
        if letter != "d":
            extra = TRUNCATED if letter.isupper() else 0
            found.append((rest[NEXT[state]][0] + REROLE + extra, "R", NEXT[state]))
            kept = KEPT[state].get(letter.lower())
            if kept is not None:
                found.append((rest[kept][0] + extra, "K", kept))
        choices.append(min(found))
    return with_inserts(choices)


def read_plan(signature: str, path: list[tuple[Choice, ...]]) -> dict:
    """The cheapest edits of a signature, whose nodes are on `path` from the end to the beginning."""
    state, at, place, edits = START, 0, 0, []
    while True:
        _, edit, after = path[len(signature) - at][state]
        if not edit:
            break
        kept = edit != "D"
        edits.append({"position": None if edit == "I" else at, "place": place if kept else None, "edit": edit,
                      "role": ROLES[after] if edit in "IR" else None})
        place, at, state = place + kept, at + (edit != "I"), after
    return {"signature": signature, "cost": path[-1][START][0], "audit": "".join(e["edit"] for e in edits), "edits": edits}


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """The cheapest edits (PLAN_SCHEMA) of each distinct `signature`."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, path = "", [END]
        for whole in batches:
            for part in range(0, len(whole), 1000):
                plans = []
                for signature in whole.column(0).slice(part, 1000).to_pylist():
                    shared, limit = 0, min(len(signature), len(before))
                    while shared < limit and signature[-1 - shared] == before[-1 - shared]:
                        shared += 1
                    del path[shared + 1:]
                    for letter in reversed(signature[:len(signature) - shared]):
                        path.append(node_before(letter, path[-1]))
                    plans.append(read_plan(signature, path))
                    before = signature
                yield pa.RecordBatch.from_pylist(plans, _PLAN)

    backwards = F.reverse("signature")
    return (signatures.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
            .mapInArrow(solve, PLAN_SCHEMA))


def row_letter() -> Column:
    """The signature letter of a row, from its role initial and fault."""
    return (F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper("initial"))
            .otherwise(F.col("initial")))


def with_faults(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows as (conv, turn, role, text, position, fault, initial, letter), written once; nulls of role and text are one space.

    `position` counts a conversation's rows by turn, nulls first, then role and text. `fault` is the
    first of blank, duplicate (role and text seen before) and truncated (no . ! or ? at the end) that holds.
    `conv` wraps the key, so that rows without one are equal to each other.
    """
    rows = conversations.select(
        F.struct(F.col(key).alias("key")).alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text")).withColumn("said", F.sha2(F.concat_ws(":", "role", "text"), 256))
    # Counted in pieces, so a very long conversation is spread over many tasks.
    placed = running_sums(rows, ["conv"], ["turn", "role", "said"], {"position": F.lit(1)}).withColumn(
        "position", F.col("position") - 1)
    placed = materialize(placed, "placed-rows")
    repeated = (placed.groupBy("conv", "said").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("times"))
                .where("times > 1").select("conv", "said", "first"))
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("position") > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    marked = placed.join(repeated, ["conv", "said"], "left")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return materialize(marked.withColumns({"fault": fault, "initial": known}).withColumn("letter", row_letter())
                       .drop("said", "first", "times"), "faulty-rows")


def repair_conversations(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(report, rows): one report per conversation, and the rows of the repaired conversations.

    The report has the key, gaps (turns missing between the first and the last), the number of
    blank, duplicate and truncated rows, illegal (neighbours whose roles may not follow each other),
    cost, and audit: the edits in order, as Keep, Rerole, Delete and Insert; of equally cheap
    ones, those that sort first. The repaired rows have the key, place, role, text, edit, and position,
    the row's place before. Rows without a key count as one conversation. Other columns are ignored.
    """
    rows = with_faults(conversations, key, turn, role, text)

    def in_order(place: str, value: str) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, value))), lambda r: r[value]), "")

    faults = ("blank", "duplicate", "truncated")
    # First by stretches of rows, so a very long conversation is spread over many tasks.
    chunks = rows.groupBy("conv", F.floor(F.col("position") / CHUNK).alias("chunk")).agg(
        in_order("position", "letter").alias("letters"), in_order("position", "initial").alias("initials"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in faults], F.min("turn").alias("low"), F.max("turn").alias("high"))
    turns = rows.where("turn IS NOT NULL").select("conv", "turn").distinct().groupBy("conv").agg(F.count("*").alias("turns"))

    whole = chunks.groupBy("conv").agg(
        in_order("chunk", "letters").alias("signature"), in_order("chunk", "initials").alias("initials"),
        *[F.sum(f).alias(f) for f in faults], F.min("low").alias("low"), F.max("high").alias("high"))
    # Each legal neighbour pair is one place; a look-ahead counts overlapping ones.
    legal = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    signed = materialize(
        whole.join(turns, "conv", "left")
        .select("conv", "signature", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).alias("gaps"),
                "blank", "duplicate", "truncated", (F.length("initials") - 1 - legal).cast("long").alias("illegal")), "signatures")
    plans = materialize(plan_repairs(signed), "repair-plans")
    report = signed.join(plans.drop("edits"), "signature").select(
        F.col("conv.key").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = (signed.select("conv", "signature").join(plans.select("signature", "edits"), "signature")
             .select("conv", F.inline("edits")).where("edit <> 'D'").withColumnRenamed("role", "new_role"))
    kept = edits.join(rows.select("conv", "position", "role", "text"), ["conv", "position"], "left")
    repaired = kept.select(F.col("conv.key").alias(key), "place", F.coalesce("new_role", "role").alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), "edit", "position")
    return report, repaired


def text_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation, the SHA-256 of its `role:text` lines joined by newlines; a task holds one batch of rows at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha, found = None, None, []
        for batch in batches:
            for conversation, line in zip(*(c.to_pylist() for c in batch.columns)):
                if sha is None or conversation != current:
                    if sha is not None:
                        found.append((current, sha.hexdigest()))
                    current, sha = conversation, hashlib.sha256(line.encode())
                else:
                    sha.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], batch.schema.field(0).type),
                                              pa.array([f[1] for f in found], pa.string())], ["conv", "sha256"])
            kind, found = batch.schema.field(0).type, []
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([sha.hexdigest()])], ["conv", "sha256"])

    kind = repaired.schema[key].dataType.simpleString()
    return (repaired.repartition(key).sortWithinPartitions(key, "place")
            .select(key, F.concat_ws(":", "role", "text")).mapInArrow(digest, f"conv {kind}, sha256 string")
            .select(F.col("conv").alias(key), F.col("sha256").alias("repaired_sha256")))
