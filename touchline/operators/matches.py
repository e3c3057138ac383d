"""Stored matches: the first clean row of each (match_date, home_team, away_team).

The fact keeps one row per match key, the earliest in source order; the division
is not part of the key and a later corrected score is ignored. Dedup is a
row_number() = 1 filter, which Spark plans as a group limit on both sides of the
shuffle, so a key repeated millions of times is cut to one row per map task
before it moves. Written rows that were numbered before (with_row_id) stay where
they are: only their match keys move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import default_season_style, season_label, sql_default_style, sql_season_label
from touchline.operators.cleaning import CLEAN_ROWS_CTES
from touchline.sources.feed import MATCH_KEY, MEASURE_COLUMNS, RATING_COLUMNS

# Columns of a stored match, in table order.
STORED_COLUMNS = ["match_id", "match_date", "season", "division_name", "home_team", "away_team"] + MEASURE_COLUMNS
# Where each stored row came from.
LINEAGE_COLUMNS = ["feed_id", "line_no", "delivered_at", "src_pos"]


def registered_styles(league_register: DataFrame) -> DataFrame:
    """division_name -> registered season_style, where one is registered."""
    return (league_register.filter(F.col("season_style").isNotNull())
            .select("division_name", F.col("season_style").alias("registered_style")))


def with_season_style(df: DataFrame, league_register: DataFrame) -> DataFrame:
    """Add season_style: the registered one, else the built-in calendar list.

    The register has one row per division and does not grow with the feed, so
    it is broadcast.
    """
    styles = F.broadcast(registered_styles(league_register))
    return (df.join(styles, "division_name", "left")
            .withColumn("season_style", F.coalesce("registered_style", default_season_style("division_name")))
            .drop("registered_style"))


def with_season(df: DataFrame, league_register: DataFrame) -> DataFrame:
    """Add season_style and season to rows with division_name and a date match_date."""
    styled = with_season_style(df, league_register)
    return styled.withColumn("season", season_label("match_date", "season_style"))


def keep_first(df: DataFrame, key: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """One row per key: the first by `order` (default: source position)."""
    order_cols = order or (["src_pos", "row_uid"] if "row_uid" in df.columns else ["src_pos"])
    w = Window.partitionBy(*(key or MATCH_KEY)).orderBy(*order_cols)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def with_row_id(df: DataFrame) -> DataFrame:
    """Number the rows, for the functions below. The numbers are fixed only once the result is written."""
    return df.withColumn("row_id", F.monotonically_increasing_id())


def rows_in_place(df: DataFrame, ids: DataFrame, among: bool = True) -> DataFrame:
    """The written rows whose row_id is among `ids`, or with among=False is not, without sorting or shuffling them.

    Every task gets one bit per row, which says whether it is among them: 12 MB for 100 million rows.
    """
    bucket, place = F.bitmap_bucket_number("row_id"), F.bitmap_bit_position("row_id")
    # One task makes the whole bitmap of a bucket, else each would send its own nearly empty one.
    bitmaps = (ids.select(bucket.alias("__bucket"), place.alias("__place")).repartition("__bucket")
               .groupBy("__bucket").agg(F.bitmap_construct_agg("__place").alias("__bitmap")))
    # As an array of longs, a bitmap is read where it lies; as binary, it would be copied for every row.
    words = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.conv(
        F.hex(F.substring("__bitmap", i * 8 + 1, F.lit(8))), 16, -10).cast("long"))
    marks = bitmaps.select("__bucket", words.alias("__marks"))
    word = F.get("__marks", F.shiftright(place, 6).cast("int"))
    # The first byte of a word holds its highest bits, the first place of a byte its lowest one.
    bit = F.getbit(word, place.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56)).cast("int"))
    return (df.withColumn("__bucket", bucket).join(F.broadcast(marks), "__bucket", "inner" if among else "left")
            .where(F.coalesce(bit, F.lit(0)) == int(among)).drop("__bucket", "__marks", "row_id"))


def keep_first_in_place(df: DataFrame) -> DataFrame:
    """keep_first for written rows with a row_id: only match keys and positions move."""
    return rows_in_place(df, df.groupBy(*MATCH_KEY).agg(F.min_by("row_id", "src_pos").alias("row_id")))


def repeated_lines(df: DataFrame) -> DataFrame:
    """The written rows (with a row_id) of matches that have more than one; only match keys move."""
    single = df.groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("lines"), F.min("row_id").alias("row_id")).where("lines = 1")
    return rows_in_place(df, single, among=False)


def stored_matches(clean_rows: DataFrame, league_register: DataFrame, rating_type: str = "decimal(7,2)") -> DataFrame:
    """The fact in name form: stored columns plus lineage.

    match_id is the kept line's source position: unique, positive, and larger for
    lines delivered later.
    """
    first = keep_first_in_place(clean_rows) if "row_id" in clean_rows.columns else keep_first(clean_rows)
    kept = with_season(first, league_register)
    return kept.select(
        F.col("src_pos").alias("match_id"), "match_date", "season", "division_name",
        "home_team", "away_team",
        *[F.col(c).cast(rating_type).alias(c) if c in RATING_COLUMNS else F.col(c) for c in MEASURE_COLUMNS],
        *LINEAGE_COLUMNS)


def team_matches(stored: DataFrame) -> DataFrame:
    """Each stored match from each side: two rows per match, flagged by is_home.

    A self-match also gives two rows. won follows ft_result (case-sensitive): H
    for the home side, A for the away side, and either for a self-match.
    """
    sides = stored.withColumn("is_home", F.explode(F.array(F.lit(True), F.lit(False))))
    home = F.col("is_home")

    def side(col: str) -> F.Column:
        return F.when(home, F.col(f"home_{col}")).otherwise(F.col(f"away_{col}"))

    is_self = F.col("home_team") == F.col("away_team")
    result = F.col("ft_result")
    won = (((result == "H") & (home | is_self)) | ((result == "A") & (~home | is_self)))
    return sides.select(
        "match_date", "home_team", "away_team", "is_home",
        F.when(home, F.col("home_team")).otherwise(F.col("away_team")).alias("team_name"),
        "season", "division_name", is_self.alias("is_self_match"),
        F.when(home, F.col("ft_home_goals")).otherwise(F.col("ft_away_goals")).alias("goals_for"),
        F.when(home, F.col("ft_away_goals")).otherwise(F.col("ft_home_goals")).alias("goals_against"),
        won.alias("won"),
        F.when(won, 3).when(result == "D", 1).otherwise(0).alias("points"),
        side("elo").alias("elo"), F.when(home, F.col("away_elo")).otherwise(F.col("home_elo")).alias("opponent_elo"),
        side("shots").alias("shots"), side("target").alias("target"),
        side("fouls").alias("fouls"), side("yellow").alias("yellow"), side("red").alias("red"),
        "match_id", "src_pos")


def one_side(team_rows: DataFrame) -> DataFrame:
    """team_matches without the away row of a self-match."""
    return team_rows.filter(F.col("is_home") | ~F.col("is_self_match"))


TEAM_MATCH_COLUMNS = ["match_date", "home_team", "away_team", "is_home", "team_name", "season",
                      "division_name", "is_self_match", "goals_for", "goals_against", "won", "points",
                      "elo", "shots", "target", "fouls", "yellow", "red"]

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): stored (the fact in name form) and team_matches.

_SQL_MEASURES = ",\n    ".join(
    f"CAST({c} AS DECIMAL(7,2)) AS {c}" if c in RATING_COLUMNS else c for c in MEASURE_COLUMNS)

STORED_MATCHES_CTES = CLEAN_ROWS_CTES + f""",
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY src_pos) AS rn
    FROM clean) WHERE rn = 1
),
styled AS (
  SELECT k.*, COALESCE(r.season_style, {sql_default_style("k.division_name")}) AS season_style
  FROM kept k LEFT JOIN league_register r ON r.division_name = k.division_name
),
stored AS (
  SELECT src_pos AS match_id, match_date, {sql_season_label("match_date", "season_style")} AS season,
    division_name, home_team, away_team,
    {_SQL_MEASURES},
    feed_id, line_no, delivered_at, src_pos
  FROM styled
)"""


def _sql_side(is_home: bool) -> str:
    me, other = ("home", "away") if is_home else ("away", "home")
    won = (f"((ft_result = 'H' AND ({str(is_home).upper()} OR home_team = away_team)) OR "
           f"(ft_result = 'A' AND ({str(not is_home).upper()} OR home_team = away_team)))")
    return f"""SELECT match_date, home_team, away_team, {str(is_home).upper()} AS is_home,
    {me}_team AS team_name, season, division_name, home_team = away_team AS is_self_match,
    ft_{me}_goals AS goals_for, ft_{other}_goals AS goals_against, {won} AS won,
    CASE WHEN {won} THEN 3 WHEN ft_result = 'D' THEN 1 ELSE 0 END AS points,
    {me}_elo AS elo, {me}_shots AS shots, {me}_target AS target, {me}_fouls AS fouls,
    {me}_yellow AS yellow, {me}_red AS red, ft_result, match_id, src_pos
  FROM stored"""


TEAM_MATCHES_CTES = STORED_MATCHES_CTES + f""",
team_matches AS (
  {_sql_side(True)}
  UNION ALL
  {_sql_side(False)}
),
one_side AS (
  SELECT * FROM team_matches WHERE is_home OR NOT is_self_match
)"""

LOAD_WAREHOUSE_SQL = f"""WITH {STORED_MATCHES_CTES}
SELECT {", ".join(STORED_COLUMNS)} FROM stored"""

TEAM_MATCHES_SQL = f"""WITH {TEAM_MATCHES_CTES}
SELECT {", ".join(TEAM_MATCH_COLUMNS)} FROM team_matches"""
