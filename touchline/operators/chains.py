"""Chains of wins that link a team to the champion of its league."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize

TEAM = ["season", "division_name", "team_name"]


def winning_chains(stored: DataFrame, standings: DataFrame) -> DataFrame:
    """Per row of `standings`: the fewest wins that link the team to a champion, and such a chain of team names.

    The search goes out from the champions, one win further in each step, for all leagues at
    once; a step only looks at wins against the teams that the step before reached.
    """
    home = F.col("ft_result") == "H"
    wins = materialize(
        stored.where("home_team <> away_team AND ft_result IN ('H', 'A')")
        .select("season", "division_name", F.when(home, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
                F.when(home, F.col("away_team")).otherwise(F.col("home_team")).alias("team_name")).distinct(), "wins")
    standings = materialize(standings.select(*TEAM, "position"), "standings")
    reached = latest = materialize(standings.where("position = 1").select(*TEAM, F.array("team_name").alias("chain")), "chains")
    while not latest.isEmpty():
        further = (wins.join(latest, TEAM)
                   .select("season", "division_name", F.col("winner").alias("team_name"),
                           F.concat(F.array("winner"), "chain").alias("chain"))
                   .join(reached.select(*TEAM), TEAM, "left_anti").groupBy(*TEAM).agg(F.min("chain").alias("chain")))
        latest = materialize(further, "chains")
        reached = reached.unionByName(latest)
    return standings.join(reached, TEAM, "left").select(*TEAM, (F.size("chain") - 1).alias("links"), "chain")
