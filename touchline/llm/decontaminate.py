"""Benchmark decontamination with spaced seeds.

A seed is a window of words of which a fixed mask ignores some, so two windows still
match when an ignored word was replaced. The four masks together hit every copy of 13 or
14 words with any two of them replaced, and every copy of 15 words with any three. Hashes
of benchmark and corpus seeds are joined, and the words around every hit are compared one
by one: an overlap counts if any stretch of them is long enough and nearly all its words
agree. Items of under six words have no seed; they match documents that say nothing else.

Corpus seeds are first looked up in a bitmap of fixed size built from the benchmark's
hashes, so almost only true hits are shuffled, whatever the sizes of both tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import bound_batches, read_table
from touchline.llm.word_hashes import mix, word_hashes

#: Words that count in a seed; the others are ignored.
MASKS = ("1111011", "1100010111", "101100111", "111111")
SHORTEST = min(map(len, MASKS))
#: Words compared from before the start of a seed and from there on: all 15 of a copy, wherever its seed lies.
BEFORE, AFTER = 15 - SHORTEST, 16
CONTEXT = BEFORE + AFTER
BITMAP_BITS = 26
#: An overlap is a leak from this many words on, if at least this share of them agrees.
MIN_WORDS, MIN_AGREEMENT = 13, 0.8


def seed_rows(batch: pa.RecordBatch, bitmap: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, seed, context) of each seed of a batch's texts that the bitmap holds (or of all seeds).

    The context is the 32-bit hashes of the words around the seed's start, 0 where the text has
    none. A text too short for any seed is one as a whole.
    """
    words, offsets = word_hashes(batch.column("text"))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sizes = np.diff(offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < SHORTEST))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHORTEST - 1):
        word = words[np.minimum(offsets[short] + k, len(words) - 1)]
        whole = mix(whole + np.where(sizes[short] > k, word * np.uint64(2 * k + 3), np.uint64(0)))
    at, seeds = [], []

    def keep(places: np.ndarray, seed: np.ndarray) -> None:
        if bitmap is not None:
            bit = seed >> np.uint64(64 - BITMAP_BITS)
            known = ((bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            places, seed = places[known], seed[known]
        at.append(places)
        seeds.append(seed)

    keep(offsets[short], whole)
    for number, mask in enumerate(MASKS):
        n = max(0, len(words) - len(mask) + 1)
        seed = np.full(n, number + 1, np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                seed += words[k:k + n] * np.uint64(2 * k + 3)
                seed ^= seed >> np.uint64(31)
        inside = np.flatnonzero(row[:n] == row[len(mask) - 1:][:n])
        keep(inside, mix(seed[inside]))
    at = np.concatenate(at)
    if not len(at):
        return np.zeros(0, int), np.zeros(0, np.int64), np.zeros((0, CONTEXT), np.int32)
    places = at[:, None] + np.arange(-BEFORE, AFTER)
    inside = (places >= offsets[row[at]][:, None]) & (places < offsets[row[at] + 1][:, None])
    context = np.where(inside, (words[np.clip(places, 0, len(words) - 1)] >> np.uint64(32)) | np.uint64(1), np.uint64(0))
    return row[at], np.concatenate(seeds).view(np.int64), context.astype(np.uint32).view(np.int32)


def seeds_of(texts: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """Seeds of a table (id, text), as rows (id, seed, context)."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 2000):
                piece = batch.slice(part, 2000)
                row, seed, context = seed_rows(piece, shared.value)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, CONTEXT * len(row) + 1, CONTEXT, dtype=np.int32)), pa.array(context.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id").take(pa.array(row)), pa.array(seed), lists], ["id", "seed", "context"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, seed long, context array<int>")


def seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for the first 26 bits of every seed: 8 MB, however many seeds there are."""
    bits = (seeds.select((F.shiftrightunsigned("seed", 64 - BITMAP_BITS) + 1).alias("b"))
            .groupBy(F.expr("bitmap_bucket_number(b)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(b))").alias("bits")).toArrow())
    out = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for bucket, part in zip(bits["bucket"].to_pylist(), bits["bits"].to_pylist()):
        out[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return out


def overlapping(mine: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each context of a document (a row of `mine`) holds a leak of the item's context beside it.

    A leak is any stretch of at least 13 words that begins and ends with words that agree,
    or a whole item, if 80% of its words agree.
    """
    words, same = other != 0, (mine == other) & (other != 0)
    agree = np.pad(np.cumsum(same, axis=1), ((0, 0), (1, 0)))
    length = words.sum(axis=1)
    # An item of which no more than this is seen is seen whole, wherever the seed lies in it.
    found = (length < BEFORE + SHORTEST) & (agree[:, -1] >= MIN_AGREEMENT * length)
    for start in range(CONTEXT - MIN_WORDS + 1):
        for end in range(start + MIN_WORDS, CONTEXT + 1):
            found |= (same[:, start] & same[:, end - 1]
                      & (agree[:, end] - agree[:, start] >= MIN_AGREEMENT * (end - start)))
    return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item: str = "item_id") -> DataFrame:
    """Pairs of a document and a benchmark item whose texts overlap: key, item and overlap (words that agree).

    An overlap spans at least 13 words from anywhere in the item, or the whole item if that
    is shorter, and 80% of its words agree in place, in any letter case. An item of under six
    words is too short to tell from common phrases, so it matches only documents that are equal
    to it as a whole. Null and empty texts match nothing; repeated rows give one pair. At most 25
    words around a seed are compared, so `overlap` says 25 for longer ones.
    """
    bound_batches(documents.sparkSession)
    tests = benchmark.select(F.col(item).alias("id"), F.lower(text).alias("text"))
    tests = seeds_of(tests).distinct()
    hits = seeds_of(documents.select(F.col(key).alias("id"), F.lower(text).alias("text")), seed_bitmap(tests))
    pairs = hits.join(tests.select(F.col("id").alias("test_id"), "seed", F.col("context").alias("test_context")), "seed")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, other = (batch.column(c).flatten().to_numpy().reshape(-1, CONTEXT) for c in ("context", "test_context"))
            found = np.flatnonzero(overlapping(mine, other))
            agree = ((mine == other) & (other != 0)).sum(axis=1)[found]
            at = pa.array(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("test_id").take(at), pa.array(agree.astype(np.int32))],
                [key, item, "overlap"])

    types = [pairs.schema[c].dataType.simpleString() for c in ("id", "test_id")]
    return (pairs.select("id", "test_id", "context", "test_context")
            .mapInArrow(compare, f"`{key}` {types[0]}, `{item}` {types[1]}, overlap int")
            .groupBy(key, item).agg(F.max("overlap").alias("overlap")))


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold text of which benchmark items?"""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """`docs` without the documents that hold text of a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, base_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
