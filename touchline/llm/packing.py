"""Packing: documents as token ids in rows of one fixed length, ready for training.

Documents longer than a row are cut into whole rows and a rest. Pieces are packed by
best fit, longest first: each goes to the open row that it leaves fullest. Open rows
are counted by free space in a segment tree, which finds the least space that is large
enough in as many steps as the row length has bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import bound_batches, read_table
from touchline.llm.tokenizer import read_ranks, tokenizer

ROW_LENGTH = 2048
#: Tokens a task gathers before it packs them; bounds its memory.
POOL_TOKENS = 2_000_000


class FreeSpace:
    """Open rows by free space: a segment tree whose nodes count the rows below them."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, space: int, row: int) -> None:
        self.rows.setdefault(space, []).append(row)
        self._change(space, 1)

    def _change(self, space: int, step: int) -> None:
        node = self.leaves + space
        while node:
            self.counts[node] += step
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (space, row) of a row with the least space that is at least `size`."""
        node = self.leaves + size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):  # no row in a right sibling
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._change(space, -1)
        return space, self.rows[space].pop()


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers, no row over `length`; pieces are placed from the longest to the shortest."""
    free, rows = FreeSpace(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        space, row = free.take(size) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if space > size:
            free.add(space - size, row)
    return rows


def pack(documents: DataFrame, ranks: bytes, length: int = ROW_LENGTH, text: str = "text",
         key: str = "doc_id", order: str | None = None) -> DataFrame:
    """Packed rows of `length` ids from all texts, each text ended by one end id.

    input_ids holds the ids as little-endian unsigned 32-bit numbers, so the rows are a matrix;
    what is free behind the last segment is filled with the end id. `cu_seqlens` has the
    ends of the row's segments, from 0 on; `position_resets` where positions begin again
    at 0, once per segment; doc_ids and doc_starts say which document a segment comes
    from and at which of its tokens it starts, so that every document can be put together
    again. Null texts count as empty and give the end id alone; repeated documents are
    packed as often as they occur. Each task packs what it reads; nothing is shuffled.

    With `order`, a column of doubles, documents are sorted by it first, and each row gets
    the value of its longest piece, so that rows sorted by it mix documents as the order
    does. Repeats of a document never share a row then.
    """

    def packed(ids: list[np.ndarray], keys: list, places: list[float], key_arrow: pa.DataType) -> pa.RecordBatch:
        pieces = [(doc, start, min(length, len(tokens) - start))
                  for doc, tokens in enumerate(ids) for start in range(0, len(tokens), length)]
        rows = best_fit(np.array([size for _, _, size in pieces]), length)
        end = ids[0][-1]
        out = {name: [] for name in ("input_ids", "cu_seqlens", "position_resets", "doc_ids", "doc_starts")}
        for row in rows:
            parts = [pieces[p] for p in row]
            ends = np.cumsum([0, *(size for _, _, size in parts)])
            filled = [ids[d][s:s + n] for d, s, n in parts] + [np.full(length - ends[-1], end)]
            out["input_ids"].append(np.concatenate(filled).astype("<u4").tobytes())
            out["cu_seqlens"].append(ends)
            out["position_resets"].append(ends[:-1])
            out["doc_ids"].append([keys[d] for d, _, _ in parts])
            out["doc_starts"].append([s for _, s, _ in parts])
        types = [pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(key_arrow), pa.list_(pa.int64())]
        if order:
            out[order] = [places[pieces[row[0]][0]] for row in rows]
            types.append(pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(ranks)
        end = np.array([words.size], np.int32)
        ids, keys, places, held, inside = [], [], [], 0, set()
        for batch in batches:
            key_arrow = batch.schema.field("key").type
            for name, content, place in zip(*(batch.column(c) for c in ("key", "text", "place"))):
                name = name.as_py()
                if held >= POOL_TOKENS or name in inside:
                    yield packed(ids, keys, places, key_arrow)
                    ids, keys, places, held, inside = [], [], [], 0, set()
                ids.append(np.concatenate([words.encode(content.as_py() or ""), end]))
                keys.append(name)
                places.append(place.as_py())
                held += len(ids[-1])
                if order and name is not None:
                    inside.add(name)
        if ids:
            yield packed(ids, keys, places, key_arrow)

    bound_batches(documents.sparkSession)
    key_type = documents.schema[key].dataType.simpleString()
    place = F.col(order) if order else F.lit(None)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), place.cast("double").alias("place"))
    return (rows.orderBy("place") if order else rows).mapInArrow(
        run, f"input_ids binary, cu_seqlens array<int>, position_resets array<int>, doc_ids array<{key_type}>, "
             "doc_starts array<bigint>" + (f", `{order}` double" if order else ""))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as packed training rows."""
    return pack(read_table(spark, base_dir, "documents"), read_ranks())


def pack_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """`docs` as packed training rows, in the training order if mixing gave one."""
    return pack(docs, read_ranks(), order="mix_order" if "mix_order" in docs.columns else None)
