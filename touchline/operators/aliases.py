"""Team names that are probably spellings of one team: candidates for the list of name repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.matches import one_side
from touchline.session import materialize, shuffle_partitions

MAX_EDITS = 2


def shortened(text: Column) -> Column:
    """The text itself, and the text without each one of its characters."""
    return F.transform(F.sequence(F.lit(0), F.length(text)),
                       lambda i: F.concat(F.left(text, i - 1), F.substring(text, i + 1, F.length(text))))


def team_alias_candidates(team_rows: DataFrame) -> DataFrame:
    """Pairs of team names at most two edits apart in lower case, with each name's matches.

    Two such names become equal when at most two characters are left out of each. So every
    name is joined on hashes of its shortened forms, which names of different teams hardly
    ever share, however common their words are; the exact distance is taken of the pairs
    that met. A name has over a hundred forms, which Spark's estimate of the table's size
    leaves out, so the join is told to sort both sides rather than send one to every task.
    """
    names = materialize(one_side(team_rows).groupBy("team_name").agg(F.count(F.lit(1)).alias("matches")), "team-names")
    lower = F.lower("team_name")
    forms = F.flatten(F.transform(shortened(lower), lambda once: F.transform(shortened(once), lambda x: F.xxhash64(x))))
    spread = names.repartition(shuffle_partitions(names.sparkSession), "team_name")
    keyed = spread.select("team_name", "matches", F.explode(F.array_distinct(forms)).alias("form"))
    a, b = (keyed.select("form", F.col("team_name").alias(f"name_{x}"), F.col("matches").alias(f"matches_{x}"))
            for x in "ab")
    pairs = a.join(b.hint("merge"), "form").where("name_a < name_b")
    return (pairs.withColumn("edits", F.levenshtein(F.lower("name_a"), F.lower("name_b"), MAX_EDITS))
            .where("edits >= 0").select("name_a", "name_b", "edits", "matches_a", "matches_b").distinct())
