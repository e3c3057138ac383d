"""Keeping the first line of each match among written rows."""

from pyspark.sql import functions as F

from touchline.operators.matches import keep_first, keep_first_in_place, repeated_lines, with_row_id
from touchline.session import materialize


def test_same_rows_as_by_sorting(spark):
    lines = spark.range(0, 150_000, numPartitions=2).select(
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 211).cast("int")).alias("match_date"),
        F.concat(F.lit("Home "), F.col("id") % 307).alias("home_team"), F.lit("Away").alias("away_team"),
        ((F.col("id") * 7919) % 150_001).alias("src_pos"))
    written = materialize(with_row_id(lines))
    kept = keep_first_in_place(written)
    assert kept.columns == lines.columns
    assert kept.count() == 211 * 307
    assert kept.exceptAll(keep_first(lines)).isEmpty()


def test_of_equal_copies_of_a_line_one_is_kept(spark):
    line = spark.sql("SELECT DATE'2020-01-04' AS match_date, 'A' AS home_team, 'B' AS away_team, 5L AS src_pos")
    assert keep_first_in_place(materialize(with_row_id(line.union(line)))).count() == 1
    assert keep_first_in_place(materialize(with_row_id(line.limit(0)))).count() == 0


def test_lines_of_matches_with_several_lines(spark):
    lines = spark.range(0, 100_000, numPartitions=2).select(
        F.lit("2020-01-01").cast("date").alias("match_date"), F.lit("Away").alias("away_team"),
        F.concat(F.lit("Home "), F.when(F.col("id") % 9_999 == 0, 0).otherwise(F.col("id"))).alias("home_team"), "id")
    repeated = repeated_lines(materialize(with_row_id(lines)))
    assert sorted(r.id for r in repeated.collect()) == list(range(0, 100_000, 9_999))
    assert repeated_lines(materialize(with_row_id(lines.where("id % 9999 = 0")))).count() == 11
