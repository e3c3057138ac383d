"""Result model: home-win, draw and away-win probabilities from pre-match data.

A multinomial logistic regression (Spark ML, trained with distributed L-BFGS)
on ratings and form. Missing inputs are filled with the training mean and
flagged, so a match without ratings still gets a prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("H", "D", "A")
SPLIT_DATE = dt.date(2020, 1, 1)
NUMERIC_INPUTS = ["home_elo", "away_elo", "home_form3", "home_form5", "away_form3", "away_form5"]


def _features(df: DataFrame, means: dict[str, float]) -> DataFrame:
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(means.get(c) or 0.0)) for c in NUMERIC_INPUTS}
    missing = {f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC_INPUTS}
    out = df.withColumns({f"{c}_f": v for c, v in filled.items()}).withColumns(missing)
    return out.withColumns({
        "elo_diff": F.col("home_elo_f") - F.col("away_elo_f"),
        "form3_diff": F.col("home_form3_f") - F.col("away_form3_f"),
        "form5_diff": F.col("home_form5_f") - F.col("away_form5_f"),
    })


FEATURE_COLUMNS = ([f"{c}_f" for c in NUMERIC_INPUTS] + [f"{c}_missing" for c in NUMERIC_INPUTS]
                   + ["elo_diff", "form3_diff", "form5_diff"])


def result_model(stored: DataFrame, split_date: dt.date = SPLIT_DATE, reg_param: float = 0.001) -> DataFrame:
    """Train on matches before split_date, predict those on or after it (known results only)."""
    known = stored.filter(F.col("ft_result").isin(*LABELS))
    label = F.when(F.col("ft_result") == "H", 0.0).when(F.col("ft_result") == "D", 1.0).otherwise(2.0)
    train = known.filter(F.col("match_date") < F.lit(split_date)).withColumn("label", label)
    test = known.filter(F.col("match_date") >= F.lit(split_date))

    means_row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in NUMERIC_INPUTS]).first()
    means = means_row.asDict() if means_row else {}
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    lr = LogisticRegression(family="multinomial", regParam=reg_param, elasticNetParam=0.0,
                            maxIter=100, standardization=True)
    model = lr.fit(assembler.transform(_features(train, means)))
    scored = model.transform(assembler.transform(_features(test, means)))
    p = vector_to_array("probability")
    probs = scored.select("match_date", "home_team", "away_team",
                          p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away"))
    best = (F.when((F.col("p_home") >= F.col("p_draw")) & (F.col("p_home") >= F.col("p_away")), "H")
            .when(F.col("p_draw") >= F.col("p_away"), "D").otherwise("A"))
    return probs.withColumn("predicted_result", best)


def mean_log_loss(predictions: DataFrame, stored: DataFrame) -> DataFrame:
    """Mean log loss of predictions against the stored results (for evaluation)."""
    joined = predictions.join(stored.select("match_date", "home_team", "away_team", "ft_result"),
                              ["match_date", "home_team", "away_team"])
    p = (F.when(F.col("ft_result") == "H", F.col("p_home"))
         .when(F.col("ft_result") == "D", F.col("p_draw")).otherwise(F.col("p_away")))
    return joined.agg(F.avg(-F.log(F.greatest(p, F.lit(1e-15)))).alias("log_loss"))
