"""Dimensions, surrogate keys and the fact in key form.

Team keys follow first appearance: all home names in source order, then all
away names. A name's first appearance is a single long (side * 2^62 + source
position), so it is found by a hash aggregate with a partial step, and keys are
numbered with the distributed dense_number rather than a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import date_key, default_season_style, sql_default_style, sql_season_label
from touchline.functions.ordering import dense_number
from touchline.operators.cleaning import CLEAN_ROWS_CTES
from touchline.operators.matches import STORED_MATCHES_CTES, registered_styles
from touchline.sources.feed import MEASURE_COLUMNS, RATING_COLUMNS

SIDE_SLOT = 1 << 62

# Column limits of the warehouse tables.
MAX_TEAM_NAME = 50
MAX_DIVISION_NAME = 4
MAX_SEASON_STYLE = 10
MAX_SEASON = 10
MAX_RESULT = 1
RATING_LIMIT = 100000  # decimal(7,2) holds less than this in absolute value


def first_appearance_of_teams(rows: DataFrame) -> DataFrame:
    """team_name and first_pos over the home-then-away sequence of `rows` (with src_pos)."""
    sides = rows.select(
        F.explode(F.array(
            F.struct(F.col("home_team").alias("team_name"), F.col("src_pos").alias("pos")),
            F.struct(F.col("away_team").alias("team_name"), (F.col("src_pos") + F.lit(SIDE_SLOT)).alias("pos")),
        )).alias("s")).select("s.*")
    return sides.groupBy("team_name").agg(F.min("pos").alias("first_pos"))


def dim_team(rows: DataFrame, start: int = 1) -> DataFrame:
    """team_key (1, 2, ... by first appearance) and team_name.

    `rows` are clean rows or stored matches with src_pos; both give the same
    dimension, since a stored match is the first of the lines sharing its teams.
    """
    firsts = first_appearance_of_teams(rows)
    return (dense_number(firsts, ["first_pos"], F.col("first_pos"), "team_key", start, key_type="int")
            .select("team_key", "team_name"))


def dim_division(clean_rows: DataFrame, league_register: DataFrame) -> DataFrame:
    """division_key by first appearance, division_name, and the stored season style.

    Division codes are a fixed set that does not grow with the feed, so the
    numbering window over them is small.
    """
    firsts = clean_rows.groupBy("division_name").agg(F.min("src_pos").alias("first_pos"))
    keyed = firsts.withColumn("division_key", F.row_number().over(Window.orderBy("first_pos")).cast("int"))
    styles = F.broadcast(registered_styles(league_register))
    return (keyed.join(styles, "division_name", "left")
            .select("division_key", "division_name",
                    F.coalesce("registered_style", default_season_style("division_name")).alias("season_style")))


def dim_date(clean_rows: DataFrame) -> DataFrame:
    """Every day from the first to the last match date, with key, month and quarter.

    The day count is bounded by the calendar span, not by the feed size.
    """
    span = clean_rows.agg(F.min("match_date").alias("lo"), F.max("match_date").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(date_key("full_date").alias("date_key"), "full_date",
                       F.month("full_date").alias("month"), F.quarter("full_date").alias("quarter"))


def team_firsts_by_batch(clean_rows: DataFrame) -> DataFrame:
    """team_name, first_pos and first_feed_id, with files taken one batch at a time.

    Within a file the home names come first, then the away names; first_pos
    orders (file rank, side, line) in one long.
    """
    pos = (F.col("file_rank") * F.lit(4 << 31)  # file slot, then side, then line
           + F.col("side") * F.lit(1 << 31) + F.col("line_no"))
    ranked = clean_rows.withColumn("file_rank", F.shiftright(F.col("src_pos"), 31))
    sides = ranked.select(
        "feed_id", "file_rank",
        F.explode(F.array(
            F.struct(F.col("home_team").alias("team_name"), F.lit(0).alias("side"), F.col("line_no")),
            F.struct(F.col("away_team").alias("team_name"), F.lit(1).alias("side"), F.col("line_no")),
        )).alias("s")).select("feed_id", "file_rank", "s.*")
    return (sides.withColumn("pos", pos.cast("long")).groupBy("team_name")
            .agg(F.min("pos").alias("first_pos"), F.min_by("feed_id", "pos").alias("first_feed_id")))


def assign_team_keys_by_batch(clean_rows: DataFrame) -> DataFrame:
    """team_name, team_key and first_feed_id, keys given file by file in delivery order.

    Since files are taken in source order, this is first appearance with the
    side ranked inside each file rather than across the whole feed.
    """
    firsts = team_firsts_by_batch(clean_rows)
    return (dense_number(firsts, ["first_pos"], F.col("first_pos"), "team_key", key_type="int")
            .select("team_name", "team_key", "first_feed_id"))


def map_team_keys(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Add home_team_key and away_team_key by exact name match (NULL when unknown)."""
    home = teams.select(F.col("team_name").alias("home_team"), F.col("team_key").alias("home_team_key"))
    away = teams.select(F.col("team_name").alias("away_team"), F.col("team_key").alias("away_team_key"))
    return rows.join(home, "home_team", "left").join(away, "away_team", "left")


def map_division_keys(rows: DataFrame, divisions: DataFrame) -> DataFrame:
    """Add division_key and the stored season_style by exact code.

    Division codes are a fixed, small set, so the dimension is broadcast.
    """
    return rows.join(F.broadcast(divisions.select("division_name", "division_key", "season_style")),
                     "division_name", "left")


def unmapped_keys(rows: DataFrame, teams: DataFrame, divisions: DataFrame) -> DataFrame:
    """One row: rows whose home, away or division has no key, and whether the load fails."""
    mapped = map_division_keys(map_team_keys(rows, teams), divisions)
    counts = mapped.agg(
        F.count_if(F.col("home_team_key").isNull()).alias("unmapped_home"),
        F.count_if(F.col("away_team_key").isNull()).alias("unmapped_away"),
        F.count_if(F.col("division_key").isNull()).alias("unmapped_division"))
    return counts.withColumn(
        "load_fails", (F.col("unmapped_home") + F.col("unmapped_away") + F.col("unmapped_division")) > 0)


FACT_COLUMNS = (["match_id", "date_key", "season", "division_key", "home_team_key", "away_team_key",
                 "ft_home_goals", "ft_away_goals", "ft_result"]
                + [c for c in MEASURE_COLUMNS if c not in ("ft_home_goals", "ft_away_goals", "ft_result")])


def fact_matches(stored: DataFrame, teams: DataFrame, divisions: DataFrame) -> DataFrame:
    """The fact in key form: names and date replaced by dimension keys."""
    keyed = map_division_keys(map_team_keys(stored, teams), divisions)
    return keyed.withColumn("date_key", date_key("match_date")).select(*FACT_COLUMNS)


def constraint_violations(teams: DataFrame, dates: DataFrame, divisions: DataFrame,
                          fact: DataFrame) -> DataFrame:
    """One row per (table_name, rule) with the number of rows breaking it.

    Each table is scanned once for its NOT NULL, length and range rules; unique
    rules are a count per key, foreign keys a left anti join per dimension.
    """
    def row_rules(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
        agg = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, cond in enumerate(rules.values())])
        entries = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("rule"),
                                     F.col(f"r{i}").cast("long").alias("violations"))
                            for i, name in enumerate(rules)])
        return agg.select(F.inline(entries))

    def not_null(cols):
        return {f"not_null:{c}": F.col(c).isNull() for c in cols}

    def too_long(col, n):
        return {f"max_length:{col}": F.length(col) > n}

    def unique(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        dup = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations")))
        return dup.select(F.lit(table).alias("table_name"), F.lit("unique:" + ",".join(cols)).alias("rule"),
                          "violations")

    def foreign(col: str, dim: DataFrame, dim_col: str) -> DataFrame:
        missing = fact.select(col).join(dim.select(F.col(dim_col).alias(col)), col, "left_anti")
        return missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit("fact_matches").alias("table_name"), F.lit(f"fk:{col}").alias("rule"), "violations")

    rating_out = {f"range:{c}": F.abs(F.col(c)) >= RATING_LIMIT for c in RATING_COLUMNS}
    parts = [
        row_rules(teams, "dim_team", {**not_null(["team_key", "team_name"]),
                                      **too_long("team_name", MAX_TEAM_NAME)}),
        row_rules(dates, "dim_date", not_null(["date_key", "full_date", "month", "quarter"])),
        row_rules(divisions, "dim_division", {**not_null(["division_key", "division_name", "season_style"]),
                                              **too_long("division_name", MAX_DIVISION_NAME),
                                              **too_long("season_style", MAX_SEASON_STYLE)}),
        row_rules(fact, "fact_matches", {
            **not_null(["match_id", "date_key", "season", "division_key", "home_team_key", "away_team_key"]),
            **too_long("season", MAX_SEASON), **too_long("ft_result", MAX_RESULT),
            **too_long("ht_result", MAX_RESULT), **rating_out}),
        unique(teams, "dim_team", ["team_key"]), unique(teams, "dim_team", ["team_name"]),
        unique(dates, "dim_date", ["date_key"]), unique(dates, "dim_date", ["full_date"]),
        unique(divisions, "dim_division", ["division_key"]), unique(divisions, "dim_division", ["division_name"]),
        unique(fact, "fact_matches", ["match_id"]),
        unique(fact, "fact_matches", ["date_key", "home_team_key", "away_team_key"]),
        foreign("date_key", dates, "date_key"), foreign("division_key", divisions, "division_key"),
        foreign("home_team_key", teams, "team_key"), foreign("away_team_key", teams, "team_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

DIM_TEAM_CTES = CLEAN_ROWS_CTES + """,
team_firsts AS (
  SELECT team_name, min(pos) AS first_pos FROM (
    SELECT home_team AS team_name, src_pos AS pos FROM clean
    UNION ALL
    SELECT away_team, src_pos + 4611686018427387904 FROM clean) GROUP BY team_name
),
dim_team AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) AS INTEGER) AS team_key, team_name FROM team_firsts
)"""

DIM_TEAM_SQL = f"WITH {DIM_TEAM_CTES}\nSELECT team_key, team_name FROM dim_team"

DIM_DIVISION_CTES = f"""
division_firsts AS (
  SELECT division_name, min(src_pos) AS first_pos FROM clean GROUP BY division_name
),
dim_division AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) AS INTEGER) AS division_key, d.division_name,
    COALESCE(r.season_style, {sql_default_style("d.division_name")}) AS season_style
  FROM division_firsts d LEFT JOIN league_register r ON r.division_name = d.division_name
)"""

DIM_DIVISION_SQL = f"WITH {CLEAN_ROWS_CTES},{DIM_DIVISION_CTES}\nSELECT division_key, division_name, season_style FROM dim_division"

DIM_DATE_SQL = f"""WITH {CLEAN_ROWS_CTES}
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
  CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter
FROM (SELECT unnest(generate_series(min(match_date), max(match_date), INTERVAL 1 DAY)) AS d FROM clean)"""

ASSIGN_KEYS_SQL = f"""WITH {CLEAN_ROWS_CTES},
sides AS (
  SELECT home_team AS team_name, (src_pos // 2147483648) * 8589934592 + line_no AS pos, feed_id FROM clean
  UNION ALL
  SELECT away_team, (src_pos // 2147483648) * 8589934592 + 2147483648 + line_no, feed_id FROM clean
),
firsts AS (SELECT team_name, arg_min(feed_id, pos) AS first_feed_id, min(pos) AS first_pos FROM sides GROUP BY 1)
SELECT team_name, CAST(row_number() OVER (ORDER BY first_pos) AS INTEGER) AS team_key, first_feed_id FROM firsts"""

MAP_TEAM_KEYS_SQL = f"""WITH {DIM_TEAM_CTES}
SELECT c.feed_id, c.line_no, h.team_key AS home_team_key, a.team_key AS away_team_key
FROM clean c LEFT JOIN dim_team h ON h.team_name = c.home_team LEFT JOIN dim_team a ON a.team_name = c.away_team"""

MAP_DIVISION_KEYS_SQL = f"""WITH {CLEAN_ROWS_CTES},{DIM_DIVISION_CTES}
SELECT c.feed_id, c.line_no, d.division_key, d.season_style
FROM clean c LEFT JOIN dim_division d ON d.division_name = c.division_name"""

DATE_KEY_SQL = f"""WITH {CLEAN_ROWS_CTES}
SELECT feed_id, line_no, match_date,
  CAST(year(match_date) * 10000 + month(match_date) * 100 + day(match_date) AS INTEGER) AS date_key FROM clean"""

SEASON_LABEL_SQL = f"""WITH {STORED_MATCHES_CTES}
SELECT feed_id, line_no, division_name, match_date, season_style,
  {sql_season_label("match_date", "season_style")} AS season
FROM (SELECT c.*, COALESCE(r.season_style, {sql_default_style("c.division_name")}) AS season_style
      FROM clean c LEFT JOIN league_register r ON r.division_name = c.division_name)"""

UNMAPPED_CUTOFF = "2015-01-01 00:00:00"

UNMAPPED_KEYS_SQL = f"""WITH {CLEAN_ROWS_CTES},
early AS (SELECT * FROM clean WHERE delivered_at < TIMESTAMPTZ '{UNMAPPED_CUTOFF}+00'),
teams AS (SELECT home_team AS team_name FROM early UNION SELECT away_team FROM early),
divs AS (SELECT DISTINCT division_name FROM early)
SELECT count(*) FILTER (WHERE home_team NOT IN (SELECT team_name FROM teams)) AS unmapped_home,
       count(*) FILTER (WHERE away_team NOT IN (SELECT team_name FROM teams)) AS unmapped_away,
       count(*) FILTER (WHERE division_name NOT IN (SELECT division_name FROM divs)) AS unmapped_division,
       (unmapped_home + unmapped_away + unmapped_division) > 0 AS load_fails
FROM clean"""

_SQL_FACT_MEASURES = ", ".join(f"s.{c}" for c in FACT_COLUMNS[6:])

FACT_MATCHES_SQL = f"""WITH {STORED_MATCHES_CTES},
team_firsts AS (
  SELECT team_name, min(pos) AS first_pos FROM (
    SELECT home_team AS team_name, src_pos AS pos FROM stored
    UNION ALL SELECT away_team, src_pos + 4611686018427387904 FROM stored) GROUP BY team_name
),
dim_team AS (SELECT CAST(row_number() OVER (ORDER BY first_pos) AS INTEGER) AS team_key, team_name FROM team_firsts),
{DIM_DIVISION_CTES}
SELECT s.match_id, CAST(year(s.match_date) * 10000 + month(s.match_date) * 100 + day(s.match_date) AS INTEGER)
    AS date_key, s.season, d.division_key, h.team_key AS home_team_key, a.team_key AS away_team_key,
  {_SQL_FACT_MEASURES}
FROM stored s JOIN dim_division d ON d.division_name = s.division_name
  JOIN dim_team h ON h.team_name = s.home_team JOIN dim_team a ON a.team_name = s.away_team"""

LIST_TEAMS_SQL = DIM_TEAM_SQL

_FACT_CTES = FACT_MATCHES_SQL.split("\nSELECT s.match_id", 1)[0]
_FACT_SELECT = "SELECT s.match_id" + FACT_MATCHES_SQL.split("\nSELECT s.match_id", 1)[1]


def _sql_rule(table: str, rule: str, condition: str) -> str:
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE {condition}) AS violations FROM {table}"


def _sql_unique(table: str, cols: list[str]) -> str:
    keys = ", ".join(cols)
    return (f"SELECT '{table}' AS table_name, 'unique:{','.join(cols)}' AS rule, "
            f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations FROM (SELECT {keys}, count(*) AS n FROM {table} GROUP BY {keys})")


def _sql_fk(col: str, dim: str, dim_col: str) -> str:
    return (f"SELECT 'fact_matches' AS table_name, 'fk:{col}' AS rule, count(*) AS violations FROM fact_matches f "
            f"WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{dim_col} = f.{col})")


_RULES = (
    [_sql_rule("dim_team", f"not_null:{c}", f"{c} IS NULL") for c in ["team_key", "team_name"]]
    + [_sql_rule("dim_team", "max_length:team_name", f"length(team_name) > {MAX_TEAM_NAME}")]
    + [_sql_rule("dim_date", f"not_null:{c}", f"{c} IS NULL") for c in ["date_key", "full_date", "month", "quarter"]]
    + [_sql_rule("dim_division", f"not_null:{c}", f"{c} IS NULL") for c in ["division_key", "division_name",
                                                                             "season_style"]]
    + [_sql_rule("dim_division", "max_length:division_name", f"length(division_name) > {MAX_DIVISION_NAME}"),
       _sql_rule("dim_division", "max_length:season_style", f"length(season_style) > {MAX_SEASON_STYLE}")]
    + [_sql_rule("fact_matches", f"not_null:{c}", f"{c} IS NULL") for c in
       ["match_id", "date_key", "season", "division_key", "home_team_key", "away_team_key"]]
    + [_sql_rule("fact_matches", "max_length:season", f"length(season) > {MAX_SEASON}"),
       _sql_rule("fact_matches", "max_length:ft_result", f"length(ft_result) > {MAX_RESULT}"),
       _sql_rule("fact_matches", "max_length:ht_result", f"length(ht_result) > {MAX_RESULT}")]
    + [_sql_rule("fact_matches", f"range:{c}", f"abs({c}) >= {RATING_LIMIT}") for c in RATING_COLUMNS]
    + [_sql_unique("dim_team", ["team_key"]), _sql_unique("dim_team", ["team_name"]),
       _sql_unique("dim_date", ["date_key"]), _sql_unique("dim_date", ["full_date"]),
       _sql_unique("dim_division", ["division_key"]), _sql_unique("dim_division", ["division_name"]),
       _sql_unique("fact_matches", ["match_id"]),
       _sql_unique("fact_matches", ["date_key", "home_team_key", "away_team_key"])]
    + [_sql_fk("date_key", "dim_date", "date_key"), _sql_fk("division_key", "dim_division", "division_key"),
       _sql_fk("home_team_key", "dim_team", "team_key"), _sql_fk("away_team_key", "dim_team", "team_key")]
)

CONSTRAINT_VIOLATIONS_SQL = (_FACT_CTES + ",\nfact_matches AS (" + _FACT_SELECT + "),\n"
                             + "dim_date AS (SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, "
                             + "CAST(d AS DATE) AS full_date, CAST(month(d) AS INTEGER) AS month, "
                             + "CAST(quarter(d) AS INTEGER) AS quarter FROM (SELECT unnest(generate_series("
                             + "min(match_date), max(match_date), INTERVAL 1 DAY)) AS d FROM clean))\n"
                             + "\nUNION ALL\n".join(_RULES))
