"""Taking a faulty provider's files out of a loaded warehouse.

Nothing stored is rewritten: the lines that take the place of withdrawn ones are added to
the fact, and the withdrawn rows are listed in a table beside it, which `Warehouse.table`
leaves out. So the work grows with what the provider delivered, not with the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import sql_default_style, sql_season_label
from touchline.operators.dimensions import fact_matches
from touchline.operators.matches import STORED_MATCHES_CTES, stored_matches
from touchline.plans.incremental import stored_with_lines
from touchline.plans.pipeline import MatchPipeline
from touchline.plans.warehouse import WITHDRAWN, WITHDRAWN_FILES, Warehouse, stored_from_tables
from touchline.session import materialize, temporary_stages
from touchline.sources.feed import MATCH_KEY

PROVIDER = "bluefen_stats"


def withdraw_provider(pipeline: MatchPipeline, wh: Warehouse, provider: str) -> int:
    """Withdraw the files of `provider` in the pipeline's feed; return how many stored matches that concerned.

    Each of these matches is stored anew from the first clean line of another provider, or
    disappears. Dimensions and all other matches stay as they are. Later loads leave the files out. A run that was stopped
    can be repeated, and a second run finds nothing to do.
    """
    with temporary_stages(wh.spark):
        delivered = pipeline.tables.match_feed.select("feed_id").distinct()
        files = materialize(pipeline.tables.feed_files.where(F.col("provider") == provider).select("feed_id")
                            .join(delivered, "feed_id", "left_semi"), "withdrawn-files")
        ranks = pipeline.ranked_files.join(files, "feed_id", "left_semi").select("file_rank")
        stored = stored_from_tables(wh).withColumn("file_rank", F.shiftright("match_id", 31))
        gone = materialize(stored.join(ranks, "file_rank", "left_semi").select("match_id", *MATCH_KEY), "withdrawn")
        others = pipeline.clean.join(files, "feed_id", "left_anti").join(gone, MATCH_KEY, "left_semi")
        fact = fact_matches(stored_matches(others, pipeline.tables.league_register),
                            wh.table("dim_team"), wh.table("dim_division"))
        added = fact.join(wh.table("fact_matches").select("match_id"), "match_id", "left_anti")
        wh.append("fact_matches", materialize(added, "replacements"))
        gone.write.mode("append").parquet(wh.path(WITHDRAWN))
        files.write.mode("append").parquet(wh.path(WITHDRAWN_FILES))
        return gone.count()


def remaining_matches(wh: Warehouse, ranked_files: DataFrame) -> DataFrame:
    """Stored matches with the line each comes from, and whether it replaced a withdrawn one."""
    gone = wh.spark.read.parquet(wh.path(WITHDRAWN)).select(*MATCH_KEY).distinct().withColumn("gone", F.lit(True))
    return stored_with_lines(wh, ranked_files).join(gone, MATCH_KEY, "left").select(
        *MATCH_KEY, "division_name", "season", "ft_home_goals", "ft_away_goals", "ft_result", "feed_id", "line_no",
        F.coalesce("gone", F.lit(False)).alias("replaced"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the first line of other providers, and who delivered the first of all.

_STYLE = f"COALESCE(g.season_style, {sql_default_style('r.division_name')})"

WITHDRAW_PROVIDER_SQL = f"""WITH {STORED_MATCHES_CTES},
other AS (
  SELECT c.* FROM clean c JOIN feed_files f ON f.feed_id = c.feed_id WHERE f.provider <> '{PROVIDER}'
),
remaining AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY src_pos) AS nth FROM other)
  WHERE nth = 1
)
SELECT r.match_date, r.home_team, r.away_team, r.division_name, {sql_season_label("r.match_date", _STYLE)} AS season,
  r.ft_home_goals, r.ft_away_goals, r.ft_result, r.feed_id, r.line_no, f.provider = '{PROVIDER}' AS replaced
FROM remaining r JOIN stored s USING (match_date, home_team, away_team) JOIN feed_files f ON f.feed_id = s.feed_id
LEFT JOIN league_register g ON g.division_name = r.division_name"""


APPEND_IF_ABSENT_SQL = f"""WITH {STORED_MATCHES_CTES},
left_in AS (
  SELECT c.* FROM clean c JOIN feed_files f ON f.feed_id = c.feed_id
  WHERE NOT (f.provider = '{PROVIDER}' AND f.delivered_at < TIMESTAMP '2020-01-01')
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY src_pos) AS nth FROM left_in)
  WHERE nth = 1
)
SELECT r.match_date, r.home_team, r.away_team, r.division_name, {sql_season_label("r.match_date", _STYLE)} AS season,
  r.ft_home_goals, r.ft_away_goals, r.ft_result, r.feed_id, r.line_no, r.delivered_at >= TIMESTAMP '2020-01-01' AS appended
FROM firsts r LEFT JOIN league_register g ON g.division_name = r.division_name"""
