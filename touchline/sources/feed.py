"""The provider feed tables and their source order.

Source order is the order lines were delivered: files by delivered_at, then
feed_id; lines by line_no. It is reduced to one long, the source position
file_rank * 2^31 + line_no, so "first row wins" rules are plain minimums and
ordered windows sort on a single column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.ordering import LINE_SLOTS, dense_number

# The 28 columns of a results file, in file order.
FEED_COLUMNS = [
    "division_name", "match_date", "home_team", "away_team",
    "home_elo", "away_elo", "home_form3", "home_form5", "away_form3", "away_form5",
    "ft_home_goals", "ft_away_goals", "ft_result",
    "ht_home_goals", "ht_away_goals", "ht_result",
    "home_shots", "away_shots", "home_target", "away_target",
    "home_fouls", "away_fouls", "home_corners", "away_corners",
    "home_yellow", "away_yellow", "home_red", "away_red",
]
LINE_ID = ["feed_id", "line_no"]
RATING_COLUMNS = ["home_elo", "away_elo"]
TEXT_COLUMNS = ["division_name", "match_date", "home_team", "away_team", "ft_result", "ht_result"]
INT_COLUMNS = [c for c in FEED_COLUMNS if c not in TEXT_COLUMNS and c not in RATING_COLUMNS]
# The 24 measures after date, division and teams.
MEASURE_COLUMNS = FEED_COLUMNS[4:]
MATCH_KEY = ["match_date", "home_team", "away_team"]

FEED_SCHEMA = ", ".join(
    ["feed_id bigint", "line_no int"]
    + [f"{c} {'string' if c in TEXT_COLUMNS else 'double' if c in RATING_COLUMNS else 'int'}"
       for c in FEED_COLUMNS])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table `name` under `base_dir`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_match_feed(spark: SparkSession, base_dir: str, with_row_uid: bool = False) -> DataFrame:
    """match_feed; with_row_uid adds `row_uid`, which tells exact copies of a line apart.

    The id hashes the file path with the row's index in it, so it is the same on
    every read of the same files.
    """
    df = read_table(spark, base_dir, "match_feed")
    if with_row_uid:
        df = df.withColumn("row_uid", F.xxhash64(F.col("_metadata.file_path"),
                                                 F.col("_metadata.row_index")))
    return df


def rank_files(feed_files: DataFrame) -> DataFrame:
    """feed_id, delivered_at and file_rank: 1, 2, ... by (delivered_at, feed_id)."""
    files = feed_files.select("feed_id", "delivered_at")
    return dense_number(files, ["delivered_at", "feed_id"], F.unix_micros("delivered_at"),
                        "file_rank", stage_input=False)


def with_source_position(feed: DataFrame, ranked_files: DataFrame) -> DataFrame:
    """Add delivered_at and src_pos (file_rank * 2^31 + line_no) to feed lines."""
    return (feed.join(ranked_files, "feed_id")
            .withColumn("src_pos", F.col("file_rank") * F.lit(LINE_SLOTS) + F.col("line_no"))
            .drop("file_rank"))


@dataclass
class FeedTables:
    """The tables a load reads: the feed, its delivery log and the division register."""

    match_feed: DataFrame
    feed_files: DataFrame
    league_register: DataFrame

    @staticmethod
    def from_dir(spark: SparkSession, base_dir: str, with_row_uid: bool = False) -> "FeedTables":
        return FeedFolder(spark, base_dir, with_row_uid)

    def ranked_files(self) -> DataFrame:
        return rank_files(self.feed_files)


class FeedFolder(FeedTables):
    """The tables of a folder, each opened on first use, so a load that is skipped never touches the feed."""

    def __init__(self, spark: SparkSession, base_dir: str, with_row_uid: bool = False):
        self._source = spark, base_dir
        self._with_row_uid = with_row_uid

    @cached_property
    def match_feed(self) -> DataFrame:
        return read_match_feed(*self._source, self._with_row_uid)

    @cached_property
    def feed_files(self) -> DataFrame:
        return read_table(*self._source, "feed_files")

    @cached_property
    def league_register(self) -> DataFrame:
        return read_table(*self._source, "league_register")
