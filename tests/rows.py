"""Builders for small hand-written feed rows and stored matches."""

import datetime as dt

from touchline.sources.feed import FEED_COLUMNS, FEED_SCHEMA, MEASURE_COLUMNS

STORED_SCHEMA = ", ".join(
    ["match_id bigint", "match_date date", "season string", "division_name string", "home_team string",
     "away_team string"]
    + [f"{c} {'decimal(7,2)' if c.endswith('_elo') else 'string' if c.endswith('result') else 'int'}"
       for c in MEASURE_COLUMNS]
    + ["feed_id bigint", "line_no int", "delivered_at timestamp", "src_pos bigint"])


def feed_rows(spark, rows):
    """match_feed rows from dicts; unspecified columns are NULL except a valid default match."""
    base = {"division_name": "EN1", "match_date": "2020-01-04", "home_team": "A", "away_team": "B",
            "ft_home_goals": 1, "ft_away_goals": 0, "ft_result": "H"}
    out = []
    for i, r in enumerate(rows):
        full = {"feed_id": 1, "line_no": i + 2, **base, **r}
        out.append(tuple(full.get(c) for c in ["feed_id", "line_no"] + FEED_COLUMNS))
    return spark.createDataFrame(out, FEED_SCHEMA)


def stored_rows(spark, rows):
    """Stored matches from dicts; match_id and src_pos follow list order."""
    base = {"match_date": dt.date(2020, 1, 4), "season": "2019-20", "division_name": "EN1",
            "home_team": "A", "away_team": "B", "ft_home_goals": 1, "ft_away_goals": 0, "ft_result": "H"}
    cols = [c.split()[0] for c in STORED_SCHEMA.split(", ")]
    out = []
    for i, r in enumerate(rows):
        full = {**base, "match_id": i + 1, "src_pos": i + 1, "feed_id": 1, "line_no": i + 2, **r}
        out.append(tuple(full.get(c) for c in cols))
    return spark.createDataFrame(out, STORED_SCHEMA)
