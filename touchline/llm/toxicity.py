"""Toxicity scores by weak supervision.

Many simple voters look at a text: lexicon voters, each one word or word stem that
labelled toxic texts hold far more often than others, and pattern voters. None is
trusted as it is. A generative label model (a latent toxic / clean class that causes
the votes) estimates by expectation maximisation how accurate each voter is, and from
what the class leaves unexplained, which voters repeat each other; the votes of such
voters are weighed down. Its posteriors are the labels a linear classifier is trained
on, and that classifier, which also sees stems no voter uses, scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import bound_batches, fresh, read_table
from touchline.session import materialize

#: About how many labelled texts the voters, the label model and the classifier are fitted on.
SAMPLE_ROWS = 12_000
LEXICON_VOTERS = 96
FEATURES = 4000
#: A stem must be in this many toxic texts of the sample to vote, and in this many texts to be a feature.
MIN_TEXTS = 3
STEM_LENGTHS = (4, 5, 6)
#: Words whose stems a worker remembers.
CACHED_WORDS = 50_000
STRIPPED = "\"'`.,;:!?()[]{}<>*_-"

PATTERN_VOTERS = {
    "shouted insult": re.compile(r"\b(?:IDIOT|MORON|LOSER|SCUM|STUPID)\b"),
    "told off": re.compile(r"\byou(?:'re| are)? (?:an? |all )?(?:idiots?|morons?|losers?|scum|trash|clowns?|stupid)\b", re.I),
    "shut up": re.compile(r"\b(?:shut up|get lost|go to hell)\b", re.I),
    "angry marks": re.compile(r"[!?]{3,}"),
}


class Stems(dict):
    """Features of a white-space word: the word itself and its stems, cached by word."""

    def __init__(self, known: dict[str, float] | None = None):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> tuple[str, ...]:
        core = word.strip(STRIPPED)
        found = [f"{core}$", *(core[:n] for n in STEM_LENGTHS if len(core) >= n)] if core else []
        if self.known is not None:
            found = [f for f in found if f in self.known]
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = out = tuple(found)
        return out

    def of(self, text: str) -> set[str]:
        out: set[str] = set()
        for found in map(self.__getitem__, set(text.lower().split())):
            out.update(found)
        return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by stem, and the intercept, of the linear classifier."""

    weights: dict[str, float]
    intercept: float


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the toxic class for each row of a 0/1 vote matrix.

    A voter that stays silent abstains; one more voter calls a text clean if all others are
    silent. Each voter's rates in the two classes are estimated by expectation maximisation,
    starting from "any vote means toxic". What the classes leave unexplained shows which
    voters repeat each other (correlations over 0.3); such a group counts as one vote.
    """
    silent = ~votes.any(axis=1)
    x = np.column_stack([votes, silent]).astype(np.float64)
    post = np.where(silent, 0.02, 0.98)
    weight = np.ones(x.shape[1])
    for step in range(rounds):
        toxic, clean = ((x.T @ p + 0.1) / (p.sum() + 1) for p in (post, 1 - post))
        if step == rounds - 1:
            residual = x - np.outer(post, toxic) - np.outer(1 - post, clean)
            residual /= np.sqrt((residual ** 2).sum(axis=0)) + 1e-9
            alike = residual.T @ residual
            weight = 1 / np.maximum(1, np.where(alike > 0.3, alike, 0).sum(axis=1))
        odds = np.log(prior / (1 - prior)) + x @ (np.log(toxic / clean) * weight)
        post = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return post


def fit_linear(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int,
               decay: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features, given as the places of the ones, with probabilities as labels."""
    weights, bias = np.zeros(width), 0.0
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):  # Adam
        odds = np.bincount(rows, weights[columns], len(labels)) + bias
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels
        slope = np.append(np.bincount(columns, error[rows], width) / len(labels) + decay * weights, error.mean())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def train(spark: SparkSession, documents: DataFrame, labels: DataFrame, text: str = "text",
          key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit voters, label model and classifier on about `sample_rows` labelled texts.

    Which texts are taken depends on the key's hash alone. Labels choose the voters and
    give the share of toxic texts; the classifier itself sees only the posteriors. Rows
    with a null label or key are ignored; a key labelled twice is toxic if either row says
    so. If no text of the sample is toxic, the model scores every text 0, and if all are, 1.
    """
    bound_batches(spark)
    known = labels.where("toxic IS NOT NULL").groupBy(F.col(key).alias("k")).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("k"), F.lit(1 << 20)) < share * (1 << 20))
    sample = (documents.select(F.col(key).alias("k"), F.col(text).alias("t"))
              .join(F.broadcast(chosen), "k").select("t", "toxic"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = Stems()
        for rows in batches:
            texts = [t or "" for t in rows["t"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "toxic": rows["toxic"].cast(pa.int32()),
                "stems": pa.array([list(stems.of(t)) for t in texts], pa.list_(pa.string())),
                "patterns": pa.array([[bool(p.search(t)) for p in PATTERN_VOTERS.values()] for t in texts], pa.list_(pa.bool_()))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            toxic, every = Counter(), Counter()
            for stems, is_toxic in zip(rows["stems"].to_pylist(), rows["toxic"].to_pylist()):
                every.update(stems)
                if is_toxic:
                    toxic.update(stems)
            yield pa.RecordBatch.from_pydict({
                "stem": pa.array(list(every), pa.string()), "n": pa.array(list(every.values()), pa.int64()),
                "n_toxic": pa.array([toxic[s] for s in every], pa.int64())})

    found = materialize(sample.mapInArrow(features, "toxic int, stems array<string>, patterns array<boolean>"),
                        "labelled-sample")
    n, n_toxic = found.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return ToxicityModel({}, 30.0 if n_toxic else -30.0)
    prior = n_toxic / n
    # Stems that speak for a toxic text, most telling first: by how many more toxic texts hold them than chance gives.
    telling = (found.mapInArrow(count, "stem string, n long, n_toxic long")
               .groupBy("stem").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
               .where((F.col("n_toxic") >= MIN_TEXTS) & (F.col("n_toxic") > 3 * prior * F.col("n")))
               .orderBy(F.desc(F.col("n_toxic") * F.log(F.col("n_toxic") / (F.col("n") * prior))), "stem")
               .limit(FEATURES).toArrow().to_pandas())
    index = {s: i for i, s in enumerate(telling["stem"])}
    lexicon = np.flatnonzero(telling["n_toxic"] >= 0.8 * telling["n"])[:LEXICON_VOTERS]

    def chosen_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            at = [sorted(index[s] for s in stems if s in index) for stems in rows["stems"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"at": pa.array(at, pa.list_(pa.int32())), "patterns": rows["patterns"]})

    rows = found.mapInArrow(chosen_stems, "at array<int>, patterns array<boolean>").toArrow().to_pandas()
    present = np.zeros((len(rows), len(index)), bool)
    for i, at in enumerate(rows["at"]):
        present[i, at] = True
    posterior = label_model(np.column_stack([present[:, lexicon], np.stack(rows["patterns"])]), prior)

    places = np.nonzero(present)
    weights, intercept = fit_linear(*places, posterior, len(index))
    return ToxicityModel({s: float(weights[i]) for s, i in index.items()}, intercept)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """`documents` with `name`, 0 to 1, added, row by row; null and empty texts score as texts without any stem."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stems = Stems(model.weights)
        for texts in batches:
            odds = [model.intercept + sum(model.weights[s] for s in stems.of(t or "")) for t in texts.to_pylist()]
            yield pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return documents.withColumn(name, scored(F.col(text)))


def held_out(key: str = "doc_id") -> F.Column:
    """One row in five, by the key's checksum, is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic is each document? Learned from four fifths of the labels, so that the rest can test it."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out())
    scores = score(documents, train(spark, documents, labels))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """`docs` without the rows whose text the classifier calls toxic."""
    model = train(spark, docs, read_table(spark, base_dir, "labels").where(~held_out()))
    name = fresh(docs, "toxicity")
    return score(docs, model, name=name).where(F.col(name) < 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])
