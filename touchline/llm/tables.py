"""Small helpers shared by the text operators: reading tables and naming helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python about a MB at a time, as ten thousand long ones are too many; a limit set by the session stays."""
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, "1m")


def fresh(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` is called so (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
