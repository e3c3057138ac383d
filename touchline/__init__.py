"""touchline: a Spark warehouse for football match results.

It cleans raw match feeds, loads a star schema of teams, dates, divisions and
matches, and answers team and league questions (averages, ratios, rankings,
running totals, leaderboards) as DataFrame functions and SQL views.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
