"""Quality rules as a short-circuit cascade: the rule that rejects most for its cost is asked first.

A document is kept if no rule rejects it, so the order of the rules can't change a
verdict, only the work. The order is found by timing each rule on a sample of the
documents and counting what it rejects there.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table
from touchline.session import materialize

WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"
#: About how many documents the rules are timed on.
SAMPLE_ROWS = 2000
REPEATS = 5


@dataclass(frozen=True)
class Rule:
    """`rejects` is a Boolean SQL expression over a document's text `t` and words `w`."""

    name: str
    rejects: str


RULES = [
    Rule("word lengths", "length(array_join(w, '')) NOT BETWEEN 2 * size(w) AND 20 * size(w)"),
    Rule("symbols", "10 * regexp_count(t, '[#*$%&|<>]') > length(t)"),
    Rule("words without letters", "2 * size(filter(w, x -> NOT x RLIKE '\\\\p{L}')) > size(w)"),
    Rule("one word over and over", "size(w) > 20 * size(array_distinct(w))"),
    Rule("repeated lines", "size(split(t, '\\n')) > 3 * size(array_distinct(split(t, '\\n')))"),
]


def words(text: Column) -> Column:
    """The text's words: runs of anything but ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    bound = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return bound[0].cast("long")


def window_hashes(w: Column) -> Column:
    """A hash of each eight words in a row, by the position of the first."""
    last = F.size(w) - WINDOW + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
                  ).otherwise(F.array().cast("array<bigint>"))


def repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, each word counted once.

    Windows sorted by hash have their copies as neighbours; the positions found so,
    sorted again, each cover up to eight words, fewer where the next one begins.
    """
    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    copies = F.transform(F.array(pairs), lambda s: F.filter(s, lambda x, k: (
        F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))[0]
    places = F.sort_array(F.transform(copies, lambda x: x["i"]))
    covered = F.transform(F.array(places), lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b))[0]
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(F.lit(0)).cast("long")


def order_rules(documents: DataFrame, text: str = "text", rules: list[Rule] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second on a sample of about `sample_rows` documents, best first.

    Each rule is timed over the sample `REPEATS` times at once, so that its own work outweighs the
    start of a job, and the time of a job without a rule is taken off. Of two tries the faster counts.
    """
    total = documents.count()
    if not total:
        return list(rules)
    chosen = documents.where(F.rand(7) < sample_rows / total)
    sample = materialize(chosen.select(F.col(text).alias("t"), words(F.col(text)).alias("w")), "rule-sample")
    again = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def timed(rejects: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = again.agg(F.count_if(F.expr(rejects))).first()[0]
        return time.perf_counter() - began, rejected // REPEATS

    idle = min(timed("again < 0") for _ in range(2))[0]
    worth = {}
    for rule in rules:
        seconds, rejected = min(timed(rule.rejects) for _ in range(2))
        worth[rule.name] = (rejected + 1) / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: -worth[r.name])


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule that rejects a document, else null; later rules are then not evaluated."""
    cases = " ".join(f"WHEN {r.rejects} THEN '{r.name}'" for r in rules)
    return F.expr(f"CASE {cases} END")


def judge_quality(documents: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """`documents` with counts and verdict added, row by row: no shuffle, no row lost.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words describe the text;
    base_failed marks texts of under 20 words or with over 30% repeated words; kept is
    true for those that no other rule of the cascade rejects either. A null text counts
    as empty, and an empty one fails. Columns named like an added one are replaced.
    """
    cascade = rejected_by(rules or order_rules(documents, text))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    given = [F.col(f"row.`{c}`") for c in documents.columns if c not in added]
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    rows = rows.withColumn("w", words(F.col("t"))).withColumn("h", window_hashes(F.col("w")))
    counted = rows.select(
        "row", "t", "w", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("t")).alias("n_dup_lines"), repeated_words(F.col("h")).alias("n_repeat_words"))
    judged = counted.withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    return judged.select(*given, *added[:-1], (~F.col("base_failed") & cascade.isNull()).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents read like text? Counts and verdict for every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return judge_quality(documents).drop("text")
