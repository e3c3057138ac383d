"""The bucketed match fact: appends leave the stored side in place, and add each match once."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from touchline.plans import bucketed


def matches(spark, days, goals):
    """Made-up matches, one a day between the same teams."""
    first = dt.date(2020, 1, 1)
    rows = [(first + dt.timedelta(days=d), "A", f"Team {d % 5}", goals) for d in days]
    return spark.createDataFrame(rows, "match_date date, home_team string, away_team string, goals int")


def test_appends_shuffle_only_the_new_matches(spark, scratch):
    table = f"bucketed_{uuid.uuid4().hex[:12]}"
    bucketed.create_bucketed(matches(spark, range(60), 1), table, os.path.join(scratch, table), 16)
    plan = bucketed.not_stored(matches(spark, range(50, 90), 2), table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and plan.count("Exchange ") == 1
    assert plan.index("Exchange ") < plan.index("FileScan parquet")  # it stands in the branch of the new matches

    for _ in range(2):  # the second append adds nothing
        bucketed.append_bucketed(matches(spark, range(50, 90), 2).select("goals", "away_team", "home_team", "match_date"), table)
        got = {r.goals: r["count"] for r in spark.table(table).groupBy("goals").count().collect()}
        assert got == {1: 60, 2: 30}
    assert spark.table(table).select(F.countDistinct("match_date")).first()[0] == 90
    bucketed.append_bucketed(matches(spark, range(1), 3).limit(0), table)
    assert spark.table(table).count() == 90
