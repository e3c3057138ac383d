"""How far each provider can be trusted, and which values are likeliest where providers contradict each other.

Reliability and truth depend on each other: a provider is reliable if its values are likely, and a value is
likely if reliable providers report it. Both are estimated in turns until the reliabilities stand still. What
matters for a match detail is only which providers agree on it, so details are first summed to patterns of
agreement; the turns then work on a few rows, however large the feed is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.revisions import REVISED_COLUMNS
from touchline.session import materialize
from touchline.sources.feed import MATCH_KEY, RATING_COLUMNS

#: Reliability that a provider starts from; it counts as much as FIRST_WEIGHT reported details.
FIRST_RELIABILITY, FIRST_WEIGHT = 0.8, 10
#: A wrong value is taken to be one of this many equally likely ones.
WRONG_VALUES = 10
#: The turns end when no reliability moves by more than this, or after MOST_TURNS.
STANDSTILL, MOST_TURNS = 1e-3, 50


def reported_details(clean_rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per match and detail that two or more providers report: the different values, and the providers behind each.

    A provider speaks with its newest line of a match, and missing values say nothing.
    """
    newest = (clean_rows.join(feed_files.select("feed_id", "provider"), "feed_id").groupBy(*MATCH_KEY, "provider")
              .agg(F.max_by(F.struct(*REVISED_COLUMNS), "src_pos").alias("line")))
    matches = (newest.groupBy(*MATCH_KEY).agg(F.collect_list(F.struct("provider", "line")).alias("lines"))
               .where(F.size("lines") > 1).withColumn("lines", F.array_sort("lines")))

    def claims(column: str) -> Column:
        kind = "decimal(7,2)" if column in RATING_COLUMNS else "string"
        told = F.transform("lines", lambda line: F.struct(
            line["provider"].alias("provider"), line["line"][column].cast(kind).cast("string").alias("value")))
        return F.struct(F.lit(column).alias("detail"), F.filter(told, lambda c: c["value"].isNotNull()).alias("claims"))

    details = matches.select(*MATCH_KEY, F.inline(F.array(*[claims(c) for c in REVISED_COLUMNS]))).where(F.size("claims") > 1)
    values = details.withColumn("reported", F.array_distinct(F.transform("claims", lambda c: c["value"])))
    return values.select(*MATCH_KEY, "detail", "reported", F.transform("reported", lambda value: F.transform(
        F.filter("claims", lambda c: c["value"] == value), lambda c: c["provider"])).alias("sides"))


def judged(patterns: DataFrame, reliability: DataFrame) -> DataFrame:
    """Per pattern and side: its providers with their reliability, and the probability that its value is true."""
    votes = (patterns.select("sides", "details", F.posexplode("sides").alias("side", "provider"))
             .withColumn("provider", F.explode("provider")).join(reliability, "provider"))
    odds = F.log(F.lit(WRONG_VALUES) * F.col("reliability") / (1 - F.col("reliability")))
    sides = votes.groupBy("sides", "details", "side").agg(
        F.sum(odds).alias("weight"), F.array_sort(F.collect_list(F.struct("provider", "reliability"))).alias("providers"))
    pattern = Window.partitionBy("sides")
    share = F.exp(F.col("weight") - F.max("weight").over(pattern))
    return sides.withColumn("share", share).withColumn("probability", F.col("share") / F.sum("share").over(pattern))


def provider_reliability(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(provider, reliability), and the patterns of agreement it was estimated from."""
    patterns = materialize(details.groupBy("sides").agg(F.count(F.lit(1)).alias("details")), "agreement")
    reliability = (patterns.select(F.explode(F.flatten("sides")).alias("provider")).distinct()
                   .withColumn("reliability", F.lit(FIRST_RELIABILITY)))
    for _ in range(MOST_TURNS):
        told = judged(patterns, reliability).select("details", "probability", F.explode("providers.provider").alias("provider"))
        estimate = ((F.sum(F.col("details") * F.col("probability")) + FIRST_RELIABILITY * FIRST_WEIGHT)
                    / (F.sum("details") + FIRST_WEIGHT))
        moved = materialize(told.groupBy("provider").agg(estimate.alias("new")).join(reliability, "provider"), "reliability")
        reliability = moved.select("provider", F.col("new").alias("reliability"))
        if (moved.agg(F.max(F.abs(F.col("new") - F.col("reliability")))).first()[0] or 0) <= STANDSTILL:
            break
    return reliability, patterns


def provider_consensus(clean_rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One row per value of a match detail on which providers disagree.

    Columns: the match, detail (the column's name), value, probability, likeliest (true for one value of each
    detail) and providers, who report the value, each with its reliability from 0 to 1.
    """
    details = materialize(reported_details(clean_rows, feed_files), "details")
    reliability, patterns = provider_reliability(details)
    best = Window.partitionBy("sides").orderBy(F.desc("probability"), "side")
    sides = judged(patterns.where(F.size("sides") > 1), reliability).withColumn("likeliest", F.row_number().over(best) == 1)
    return details.where(F.size("sides") > 1).join(sides, "sides").select(
        *MATCH_KEY, "detail", F.get("reported", F.col("side")).alias("value"), "probability", "likeliest", "providers")
