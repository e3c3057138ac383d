"""Cleaning chain for raw feed rows.

Order matters and follows the warehouse rules: drop rows missing a mandatory
field, trim and repair team names, drop negative full-time scores, then parse
dates and drop unparseable or future ones. Every step is a narrow
transformation (no shuffle), so the chain runs in one pass of whole-stage code.
The reports (null profile, non-ASCII names, funnel) are separate DataFrames,
and can also be collected as observed metrics of the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchline.functions.dates import as_of_date, parse_match_date, sql_parse_match_date
from touchline.functions.names import clean_name, has_non_ascii, sql_repair, sql_trim, trim_name, repair_name
from touchline.sources.feed import FEED_COLUMNS, LINE_ID, RATING_COLUMNS

MANDATORY_COLUMNS = ["match_date", "home_team", "away_team", "ft_home_goals", "ft_away_goals", "ft_result"]
STAGES = ["drop_incomplete", "drop_negative_goals", "drop_future_dates"]
REPORT_AS_OF = "2025-12-31"


def is_complete() -> Column:
    cond = None
    for c in MANDATORY_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def has_no_negative_goals() -> Column:
    """Both full-time scores are >= 0; a NULL score fails."""
    return F.coalesce((F.col("ft_home_goals") >= 0) & (F.col("ft_away_goals") >= 0), F.lit(False))


def has_valid_date(as_of=None, column: str = "match_date") -> Column:
    """The text parses as yyyy-MM-dd and is on or before as_of; NULL fails."""
    return F.coalesce(parse_match_date(column) <= as_of_date(as_of), F.lit(False))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows whose six mandatory fields are all non-NULL."""
    return df.filter(is_complete())


def trim_team_names(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from both ends of both team names."""
    return df.withColumns({"home_team": trim_name("home_team"), "away_team": trim_name("away_team")})


def repair_team_names(df: DataFrame, repairs: Mapping[str, str] | None = None) -> DataFrame:
    """Replace known bad spellings, whole value only (names are expected trimmed)."""
    return df.withColumns({"home_team": repair_name("home_team", repairs),
                           "away_team": repair_name("away_team", repairs)})


def drop_negative_goals(df: DataFrame) -> DataFrame:
    """Keep rows with both full-time scores >= 0."""
    return df.filter(has_no_negative_goals())


def drop_future_dates(df: DataFrame, as_of=None) -> DataFrame:
    """Parse match_date to a date and keep rows on or before as_of (None: today)."""
    parsed = df.withColumn("match_date", parse_match_date("match_date"))
    return parsed.filter(F.col("match_date") <= as_of_date(as_of))


def ratings_nan_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in RATING_COLUMNS})


def clean_matches(df: DataFrame, as_of=None,
                  repairs: Mapping[str, str] | None = None) -> DataFrame:
    """The whole chain; extra input columns (such as source order) pass through."""
    trimmed = drop_incomplete(df).withColumns({
        "home_team": clean_name("home_team", repairs),
        "away_team": clean_name("away_team", repairs),
    })
    return ratings_nan_to_null(drop_future_dates(drop_negative_goals(trimmed), as_of))


def clean_with_metrics(df: DataFrame, as_of=None,
                       repairs: Mapping[str, str] | None = None) -> tuple[DataFrame, Observation]:
    """clean_matches, observing the null profile and funnel counts of the same pass.

    The Observation is filled once an action has run on the returned frame;
    `metrics_report` turns it into readable rows.
    """
    obs = Observation("feed_cleaning")
    missing = {f"null:{c}": F.count_if(_missing(c)) for c in FEED_COLUMNS}
    funnel = _funnel_counts(as_of)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          *[v.alias(k) for k, v in missing.items()],
                          *[v.alias(k) for k, v in funnel.items()])
    return clean_matches(observed, as_of, repairs), obs


def metrics_report(metrics: dict) -> dict:
    """Null profile and funnel from the observed metrics of clean_with_metrics."""
    rows = metrics.get("rows", 0)
    profile = {c: (metrics[f"null:{c}"], 100.0 * metrics[f"null:{c}"] / rows if rows else None)
               for c in FEED_COLUMNS}
    counts = [rows] + [metrics[f"kept:{s}"] for s in STAGES]
    funnel = [(s, counts[i], counts[i + 1], counts[i] - counts[i + 1]) for i, s in enumerate(STAGES)]
    return {"rows": rows, "null_profile": profile, "funnel": funnel}


def _missing(c: str) -> Column:
    if c in RATING_COLUMNS:
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def _funnel_counts(as_of=None) -> dict[str, Column]:
    first = is_complete()
    second = first & has_no_negative_goals()
    third = second & has_valid_date(as_of)
    return {f"kept:{STAGES[0]}": F.count_if(first),
            f"kept:{STAGES[1]}": F.count_if(second),
            f"kept:{STAGES[2]}": F.count_if(third)}


def null_profile(df: DataFrame) -> DataFrame:
    """Per feed column: rows, NULL count (NaN counts for ratings) and percent, in one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(_missing(c)).alias(f"n{i}") for i, c in enumerate(FEED_COLUMNS)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                        for i, c in enumerate(FEED_COLUMNS)])
    return (counts.select("rows", F.inline(entries))
            .select("column_name", "rows", "null_count",
                    F.try_divide(F.col("null_count") * 100.0, F.col("rows")).alias("null_pct")))


def cleaning_funnel(df: DataFrame, as_of=None) -> DataFrame:
    """Rows in, out and dropped at each row filter, from one aggregate over the feed."""
    kept = _funnel_counts(as_of)
    counts = df.agg(F.count(F.lit(1)).alias("c0"),
                    *[v.alias(f"c{i + 1}") for i, v in enumerate(kept.values())])
    entries = F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(i).alias("ord"),
                                 F.col(f"c{i}").alias("rows_in"), F.col(f"c{i + 1}").alias("rows_out"))
                        for i, s in enumerate(STAGES)])
    return (counts.select(F.inline(entries))
            .select("stage", "rows_in", "rows_out",
                    (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped")))


def non_ascii_teams(df: DataFrame, repairs: Mapping[str, str] | None = None) -> DataFrame:
    """Distinct trimmed and repaired names with a non-ASCII character, from complete rows."""
    complete = drop_incomplete(df)
    names = complete.select(F.explode(F.array(clean_name("home_team", repairs),
                                              clean_name("away_team", repairs))).alias("team_name"))
    return names.filter(has_non_ascii("team_name")).distinct()


def clean_names_only(df: DataFrame, repairs: Mapping[str, str] | None = None) -> DataFrame:
    """feed_id, line_no and both names trimmed and repaired, one row per input row."""
    return df.select(*LINE_ID, clean_name("home_team", repairs).alias("home_team"),
                     clean_name("away_team", repairs).alias("away_team"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning rules, over match_feed and feed_files.

SQL_HOME = sql_repair(sql_trim("home_team"))
SQL_AWAY = sql_repair(sql_trim("away_team"))
SQL_DATE = sql_parse_match_date("match_date")
SQL_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in MANDATORY_COLUMNS)

# CTEs: ranked_files, ordered_feed (with src_pos), clean (cleaned rows in source order).
CLEAN_ROWS_CTES = f"""
ranked_files AS (
  SELECT feed_id, delivered_at, row_number() OVER (ORDER BY delivered_at, feed_id) AS file_rank
  FROM feed_files
),
ordered_feed AS (
  SELECT m.*, f.delivered_at, f.file_rank * 2147483648 + m.line_no AS src_pos
  FROM match_feed m JOIN ranked_files f ON f.feed_id = m.feed_id
),
named AS (
  SELECT * REPLACE ({SQL_HOME} AS home_team, {SQL_AWAY} AS away_team)
  FROM ordered_feed WHERE {SQL_COMPLETE}
),
clean AS (
  SELECT * REPLACE ({SQL_DATE} AS match_date,
                    CASE WHEN isnan(home_elo) THEN NULL ELSE home_elo END AS home_elo,
                    CASE WHEN isnan(away_elo) THEN NULL ELSE away_elo END AS away_elo)
  FROM named
  WHERE ft_home_goals >= 0 AND ft_away_goals >= 0 AND {SQL_DATE} <= DATE '{REPORT_AS_OF}'
)"""

CLEAN_MATCHES_SQL = f"""WITH {CLEAN_ROWS_CTES}
SELECT feed_id, line_no, {", ".join(FEED_COLUMNS)} FROM clean"""

DROP_INCOMPLETE_SQL = f"""SELECT feed_id, line_no, {", ".join(MANDATORY_COLUMNS)}
FROM match_feed WHERE {SQL_COMPLETE}"""

TRIM_TEAM_NAMES_SQL = f"""SELECT feed_id, line_no, {sql_trim("home_team")} AS home_team,
  {sql_trim("away_team")} AS away_team FROM match_feed"""

REPAIR_TEAM_NAMES_SQL = f"""SELECT feed_id, line_no, {SQL_HOME} AS home_team, {SQL_AWAY} AS away_team
FROM match_feed"""

DROP_NEGATIVE_GOALS_SQL = """SELECT feed_id, line_no, ft_home_goals, ft_away_goals FROM match_feed
WHERE ft_home_goals >= 0 AND ft_away_goals >= 0"""

DROP_FUTURE_DATES_SQL = f"""SELECT feed_id, line_no, {SQL_DATE} AS match_date FROM match_feed
WHERE {SQL_DATE} <= DATE '{REPORT_AS_OF}'"""

NON_ASCII_TEAMS_SQL = f"""SELECT DISTINCT team_name FROM (
  SELECT {SQL_HOME} AS team_name FROM match_feed WHERE {SQL_COMPLETE}
  UNION ALL
  SELECT {SQL_AWAY} FROM match_feed WHERE {SQL_COMPLETE}
) WHERE regexp_matches(team_name, '[^\\x00-\\x7F]')"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in RATING_COLUMNS else ''}) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in RATING_COLUMNS else ''}) "
    f"/ count(*) AS null_pct FROM match_feed"
    for c in FEED_COLUMNS)

CLEANING_FUNNEL_SQL = f"""WITH c AS (
  SELECT count(*) AS c0,
         count(*) FILTER (WHERE {SQL_COMPLETE}) AS c1,
         count(*) FILTER (WHERE {SQL_COMPLETE} AND ft_home_goals >= 0 AND ft_away_goals >= 0) AS c2,
         count(*) FILTER (WHERE {SQL_COMPLETE} AND ft_home_goals >= 0 AND ft_away_goals >= 0
                          AND {SQL_DATE} <= DATE '{REPORT_AS_OF}') AS c3
  FROM match_feed)
SELECT 'drop_incomplete' AS stage, c0 AS rows_in, c1 AS rows_out, c0 - c1 AS rows_dropped FROM c
UNION ALL SELECT 'drop_negative_goals', c1, c2, c1 - c2 FROM c
UNION ALL SELECT 'drop_future_dates', c2, c3, c2 - c3 FROM c"""
