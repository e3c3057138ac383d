"""From raw documents to packed training rows, in five stages.

Each stage takes (spark, docs, base_dir), works on all that the one before kept, and
returns documents with the same columns; mixing adds mix_order, and packing keeps to it.
The last returns packed rows of token ids, which sorted by mix_order are the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontaminate import drop_leaks
from touchline.llm.mixing import mix_stage
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.packing import pack_stage
from touchline.llm.tables import read_table
from touchline.llm.toxicity import drop_toxic
from touchline.session import materialize

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of `base_dir`, each written to the shared folder before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
