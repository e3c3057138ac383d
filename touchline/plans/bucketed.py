"""The match fact as a catalog table in buckets by match key.

A stored match is known by its day and its two teams. With the table split and sorted by
these, an append reads each bucket where it lies and shuffles the new matches alone, so its
network traffic follows the delivery and not the history. A bucket gets one more file with
each append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators.matches import STORED_MATCHES_CTES
from touchline.sources.feed import MATCH_KEY


def create_bucketed(matches: DataFrame, table: str, path: str, buckets: int) -> None:
    """Store `matches` as the new catalog table `table` under `path`, with one file for each bucket that has rows.

    The number of buckets stays for good: choose it so that a bucket of the whole history fits a task.
    """
    (matches.repartition(buckets, *MATCH_KEY).write.bucketBy(buckets, *MATCH_KEY).sortBy(*MATCH_KEY)
     .option("path", path).saveAsTable(table))


def not_stored(matches: DataFrame, table: str) -> DataFrame:
    """The rows of `matches` whose match is not in the table; they come out split as its buckets are."""
    # A merge join at any size: the stored keys grow with the history and must never be broadcast.
    stored = matches.sparkSession.table(table).select(*MATCH_KEY).hint("merge")
    return matches.join(stored, MATCH_KEY, "left_anti").select(*matches.columns)


def append_bucketed(matches: DataFrame, table: str) -> None:
    """Add the matches that the table lacks, so that appending the same matches again adds nothing.

    `matches` holds each match once and has the columns of the table, in any order.
    """
    columns = matches.sparkSession.table(table).columns
    not_stored(matches, table).select(*columns).write.insertInto(table)


BUCKETED_FACT_SQL = f"""WITH {STORED_MATCHES_CTES},
early AS (SELECT DISTINCT match_date, home_team, away_team FROM clean WHERE delivered_at < TIMESTAMP '2020-01-01')
SELECT match_id, s.match_date, s.home_team, s.away_team, division_name, season, ft_home_goals, ft_away_goals, ft_result,
  e.match_date IS NULL AS appended
FROM stored s LEFT JOIN early e USING (match_date, home_team, away_team)"""
