"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they come) and the results are normalised. The exponent is bisected
until the mixture has a wanted entropy, or until no source is repeated more often than
allowed. The weights are then realised exactly: a source gets as many whole passes as
fit into its token budget, and for the rest a random permutation of its blocks up to
the token where the budget ends.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.tables import read_table
from touchline.session import materialize

#: Blocks a source's documents are dealt into by hash; only the last block taken is cut.
BLOCKS = 4096
MAX_REPEATS = 2.0


@dataclass(frozen=True)
class Mixture:
    """Weights are share ** exponent / norm; `budget` is the tokens of the mixture over those of the input."""

    exponent: float
    norm: float
    budget: float


def token_count(text: Column) -> Column:
    """White-space words, and one for the document's end."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")


def fit_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> Mixture:
    """Bisect the exponent over a table (share), one row per source.

    With `entropy` (in nats) the mixture gets that entropy, as nearly as exponents from 0 to
    1 allow, and the input's token count as its budget. Otherwise the budget is what gives
    every source at least one whole pass, and the exponent the least that keeps every source
    within `max_repeats` passes. Sources are summed in Spark, so there may be any number.
    """

    def measure(a: float) -> tuple[float, float, float, float]:
        p = F.pow("share", F.lit(a))
        return shares.agg(F.sum(p), F.sum(p * F.log(p)), F.min(p / F.col("share")), F.max(p / F.col("share"))).first()

    low, high = 0.0, 1.0
    for _ in range(20):
        a = (low + high) / 2
        norm, plogp, least, most = measure(a)
        too_flat = (mixture_entropy(norm, plogp) > entropy) if entropy is not None else most / least > max_repeats
        low, high = (a, high) if too_flat else (low, a)
    norm, _, least, _ = measure(high)
    return Mixture(high, norm, 1.0 if entropy is not None else norm / least)


def mixture_entropy(norm: float, plogp: float) -> float:
    """Entropy of weights p / norm, given the sums of p and of p * log(p)."""
    return math.log(norm) - plogp / norm


def mix_sources(documents: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                entropy: float | None = None, max_repeats: float = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """`documents` as often as the mixture wants each, with n_tokens, pass (1, 2, ...) and mix_order added.

    Sorted by mix_order the rows are the training order: within any stretch each source has
    its weight. A null source is a source of its own; empty and null texts count as one
    token. Rows with equal keys and texts stand side by side in the permutation but are
    each counted. Columns named like an added one are replaced.
    """
    added = ("n_tokens", "pass", "mix_order")
    given = [F.col(f"row.`{c}`") for c in documents.columns if c not in added]
    unit = lambda *what: F.pmod(F.xxhash64(*what, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rows = (documents.select(F.struct("*").alias("row"), F.coalesce(F.col(source), F.lit("\0")).alias("s"),
                             token_count(F.col(text)).alias("n"), unit(F.col(key).cast("string")).alias("u"))
            .withColumn("block", F.floor(F.col("u") * BLOCKS).cast("int")))
    blocks = materialize(rows.groupBy("s", "block").agg(F.sum("n").alias("n")), "source-blocks")
    sources = blocks.groupBy("s").agg(F.sum("n").alias("total"))
    tokens = sources.agg(F.sum("total")).first()[0] or 0
    shares = materialize(sources.withColumn("share", F.col("total") / float(tokens or 1)), "source-shares")
    mixture = fit_exponent(shares, entropy, max_repeats) if tokens else Mixture(1.0, 1.0, 1.0)

    # Passes of each source, and the block in which the last, partial pass ends.
    budget = F.pow("share", F.lit(mixture.exponent)) / mixture.norm * (mixture.budget * tokens)
    passes = shares.select("s", "total", F.round(budget / F.col("total"), 9).alias("passes"))
    before = Window.partitionBy("s").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (blocks.join(passes, "s")
            .withColumn("rest", (F.col("passes") - F.floor("passes")) * F.col("total")
                        - F.coalesce(F.sum("n").over(before), F.lit(0)))
            .where("rest > 0 AND rest <= n").select("s", "block", "rest"))
    # Inside that block, the place in the permutation from which on the budget is spent.
    so_far = Window.partitionBy("s", "block").orderBy("u")
    cuts = (rows.select("s", "block", "u", "n").join(ends, ["s", "block"])
            .where(F.col("rest") > 0).withColumn("spent", F.sum("n").over(so_far))
            .groupBy("s").agg(F.min(F.when(F.col("spent") >= F.col("rest"), F.col("u"))).alias("cut")))
    plan = materialize(passes.join(cuts, "s", "left").select(
        "s", "passes", F.floor("passes").cast("int").alias("whole"), F.coalesce("cut", F.lit(-1.0)).alias("cut")),
        "source-passes")
    times = F.col("whole") + (F.col("u") <= F.col("cut")).cast("int")
    return (rows.drop("block").join(plan, "s")
            .withColumn("pass", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))))
            .select(*given, F.col("n").alias("n_tokens"), "pass",
                    ((F.col("pass") - 1 + F.col("u")) / F.col("passes")).alias("mix_order")))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """In which order, and how often, is each document trained on? Small sources are repeated up to twice."""
    documents = read_table(spark, base_dir, "documents")
    return mix_sources(documents).select("doc_id", "source", "n_tokens", "pass", "mix_order")


def mix_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """`docs` with small sources repeated, and mix_order, the training order; every document stays at least once."""
    return mix_sources(docs).select(*[c for c in docs.columns if c != "mix_order"], "mix_order")
