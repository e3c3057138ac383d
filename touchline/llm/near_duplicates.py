"""Near duplicates: an n-gram Jaccard join with Bayesian candidate pruning.

Two texts are linked if their sets of five-word shingles have a Jaccard similarity of
0.8 or more. Texts with equal sets are first taken together. The others are found by
MinHash bands: texts that share a band, directly or through others, form a candidate
group, and similar texts miss each other in all 32 bands with a chance of 3 in a
million. Within a group, blocks of texts are compared with each other: their MinHash
values step by step, dropping a pair as soon as the posterior probability that it
reaches the threshold is below tolerance, and what remains by its whole shingle sets.
A task returns for each text its number of links and one text it is connected to, so
a group of n texts yields rows in proportion to n, never its pairs. Blocks are bounded by
the size of their shingle sets, so a task's memory depends neither on the group nor on
how long its texts are, but for a single text larger than a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected
from touchline.llm.tables import bound_batches, read_table
from touchline.llm.word_hashes import shingle_hashes, word_hashes
from touchline.session import materialize

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 32, 5
#: A pair is dropped when it is less likely than this to reach the threshold.
TOLERANCE = 1e-6
#: Bytes of shingle sets and MinHash values in a block; a task holds two blocks.
BLOCK_BYTES = 8 << 20
#: Texts of either block whose pairs are looked at together.
TILE = 256

_FACTORS = np.random.default_rng(11).integers(1, 1 << 31, size=(BANDS * BAND_ROWS, 2), dtype=np.uint32) * 2 + 1


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    hashes, offsets = shingle_hashes(*word_hashes(texts), WORDS)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set; computed in slices, for sets of any size."""
    out = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for at in range(0, len(folded), 4096):
        part = (folded[None, at:at + 4096] ^ _FACTORS[:, :1]) * _FACTORS[:, 1:]
        np.minimum(out, (part ^ (part >> np.uint32(15))).min(axis=1), out=out)
    return out


def least_matches(n: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """How many of n MinHash values must match for a pair to stay.

    With a uniform prior, the similarity after m matches of n is Beta(m + 1, n - m + 1), and
    its mass above the threshold is the chance of at most m successes in n + 1 trials.
    """
    mass = 0.0
    for m in range(n + 1):
        mass += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        if mass >= tolerance:
            return m
    return n


def similar(left: list[np.ndarray], right: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of two lists of shingle sets, with their MinHash values, reach the threshold, as a Boolean matrix."""
    alive, matches = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for at in range(0, a.shape[1], 32):
        for k in range(at, at + 32):
            matches += a[:, k, None] == b[None, :, k]
        alive &= matches >= least_matches(at + 32)
        if not alive.any():
            return alive
    rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    common = np.zeros((len(rows), len(columns)), np.float32)
    # Exact intersections: one column for each shingle found on both sides, in slices.
    mine, theirs = np.concatenate([left[i] for i in rows]), np.concatenate([right[j] for j in columns])
    shared = np.intersect1d(mine, theirs)
    places = [[np.searchsorted(shared, s[np.isin(s, shared, assume_unique=True)]) for s in side]
              for side in ([left[i] for i in rows], [right[j] for j in columns])]
    for at in range(0, len(shared), 8192):
        grids = []
        for side in places:
            grid = np.zeros((len(side), min(8192, len(shared) - at)), np.float32)
            for i, p in enumerate(side):
                grid[i, p[np.searchsorted(p, at):np.searchsorted(p, at + 8192)] - at] = 1
            grids.append(grid)
        common += grids[0] @ grids[1].T
    sizes = [np.array([len(side[i]) for i in chosen]) for side, chosen in ((left, rows), (right, columns))]
    union = sizes[0][:, None] + sizes[1][None, :] - common
    alive[np.ix_(rows, columns)] &= common >= THRESHOLD * union
    return alive


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root` (the least connected place, by place) after the places a[i] and b[i] were linked, too."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        target = np.arange(len(root))
        np.minimum.at(target, high[apart], low[apart])
        while (target[target] != target).any():
            target = target[target]
        root = target[root]


def _compare(nodes: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], one: np.ndarray,
             two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, connected text, linked texts, linked documents) for the blocks at places `one` and `two`.

    Texts are in order of their nodes. The places are the same if a block is compared with itself.
    """
    marks, same = np.stack([minhash(s) for s in sets]), one is two
    texts, documents = np.zeros((2, len(nodes)), np.int64)
    root = np.arange(len(nodes))
    for i in range(0, len(one), TILE):
        rows = one[i:i + TILE]
        for j in range(i if same else 0, len(two), TILE):
            columns = two[j:j + TILE]
            found = similar([sets[k] for k in rows], [sets[k] for k in columns], marks[rows], marks[columns])
            if same and i == j:
                np.fill_diagonal(found, False)
            else:
                texts[columns] += found.sum(axis=0)
                documents[columns] += copies[rows] @ found
            texts[rows] += found.sum(axis=1)
            documents[rows] += found @ copies[columns]
            a, b = np.nonzero(found)
            root = merge(root, rows[a], columns[b])
    linked = texts > 0
    return nodes[linked], nodes[root[linked]], texts[linked], documents[linked]


def signatures(documents: DataFrame, text: str, key: str) -> DataFrame:
    """(id, set_a, set_b, bands, shingles): 128 bits that name the shingle set, its band hashes and its size.

    Texts without words have no name and no bands.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = np.random.default_rng(5).integers(1, 1 << 62, size=BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for whole in batches:
            for part in range(0, len(whole), 1000):
                batch = whole.slice(part, 1000)
                sets = shingle_sets(batch.column("text"))
                mins = np.stack([minhash(s) for s in sets]).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
                bands = (mins * odd).sum(axis=2, dtype=np.uint64) >> np.uint64(16)
                full = [len(s) > 0 for s in sets]
                names = [[int((s * m ^ (s >> np.uint64(k))).sum(dtype=np.uint64).view(np.int64)) if len(s) else None
                          for s in sets] for k, m in ((31, odd[0]), (17, odd[1]))]
                lists = [b if f else None for b, f in zip(bands.view(np.int64), full)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(names[0], pa.int64()), pa.array(names[1], pa.int64()),
                     pa.array(lists, pa.list_(pa.int64())), pa.array([len(s) for s in sets], pa.int64())],
                    ["id", "set_a", "set_b", "bands", "shingles"])

    return (documents.select(F.col(key).cast("long").alias("id"), F.lower(text).alias("text"))
            .mapInArrow(run, "id long, set_a long, set_b long, bands array<long>, shingles long"))


def compare_groups(documents: DataFrame, members: DataFrame, text: str, key: str) -> DataFrame:
    """Links of the texts of `members` (node, copies, group, bytes of the group), as (node, other, texts, documents)."""
    blocks = F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int")
    small = members.where(blocks == 1).select("group", "bytes").distinct().agg(F.sum("bytes")).first()[0]
    packs = math.ceil((small or 1) / BLOCK_BYTES)
    placed = (members.withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("pack", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(packs)))
                          .otherwise(F.col("group")))
              .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "copies", "group", "pack", "blocks", "block",
                      F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("two")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in range(0, len(whole), 1000):
                batch = whole.slice(part, 1000)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))])],
                    ["node", "shingles"])

    chosen = (documents.select(F.col(key).cast("long").alias("node"), F.lower(text).alias("text"))
              .join(members.select("node"), "node", "left_semi").dropDuplicates(["node"])
              .mapInArrow(sets, "node long, shingles binary"))

    def compare(texts: pa.Table) -> pa.Table:
        group, node, copies, block, one, two = (texts[c].to_numpy() for c in ("group", "node", "copies", "block", "one", "two"))
        held = [np.frombuffer(s.as_buffer(), np.uint64) for s in texts["shingles"]]
        order = np.lexsort((node, group))
        found = []
        for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            left = np.flatnonzero(block[at] == one[at])
            right = left if one[at[0]] == two[at[0]] else np.flatnonzero(block[at] == two[at])
            if len(left) and len(right):
                found.append(_compare(node[at], copies[at], [held[i] for i in at], left, right))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("node", "other", "texts", "documents"), columns)))

    return (chosen.join(placed, "node").groupBy("pack", "blocks", "one", "two")
            .applyInArrow(compare, "node long, other long, texts long, documents long"))


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, class_id (the least key of its class), n_links and n_linked_texts.

    A class holds all documents connected by links. n_links counts the other documents a
    document is linked to, copies of its own text included; n_linked_texts the different
    texts among them. A text of under five words is one shingle of all its words. Texts
    without words, and rows without a key, are linked to nothing and are their own class.
    Letter case does not count. A key names one text: rows that repeat it are expected to be copies.
    """
    bound_batches(documents.sparkSession)
    signed = materialize(signatures(documents, text, key), "signatures")
    texts = materialize(
        signed.where("id IS NOT NULL AND set_a IS NOT NULL").groupBy("set_a", "set_b")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"),
             F.any_value("shingles").alias("shingles")), "texts")
    bands = texts.select("node", F.posexplode("bands").alias("band", "value"))
    first = bands.groupBy("band", "value").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = (bands.join(first, ["band", "value"]).where("node <> first")
              .select(F.col("node").alias("a"), F.col("first").alias("b")).distinct())
    groups = materialize(connected(materialize(shared, "shared-bands")), "candidates")
    weighed = groups.join(texts.select("node", "copies", (8 * F.col("shingles") + 4 * len(_FACTORS)).alias("bytes")), "node")
    sizes = weighed.groupBy("root").agg(F.sum("bytes").alias("bytes"))
    members = materialize(weighed.drop("bytes").join(sizes, "root")
                          .select("node", "copies", F.col("root").alias("group"), "bytes"), "members")
    links = materialize(compare_groups(documents, members, text, key), "links")
    roots = connected(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    classes = (texts.select("set_a", "set_b", "node", "copies").join(counts, "node", "left").join(roots, "node", "left")
               .select("set_a", "set_b", F.coalesce("root", "node").alias("root"), "copies", "texts", "documents"))
    return (signed.select("id", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(key), F.coalesce("root", "id").alias("class_id"),
                    (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("documents", F.lit(0))).alias("n_links"),
                    F.coalesce("texts", F.lit(0)).alias("n_linked_texts")))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other?"""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least doc_id, and all rows without a doc_id."""
    kept = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    stay = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stay.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
