"""Passages that repeat themselves word for word, over and over: found and reduced to one period.

A run is a stretch of words with smallest period q (words q apart are equal), at least two
periods and `least_words` long, that no neighbouring word extends. Its words agree with
those q places on over at least max(least_words - q, q) places, so some k-gram of that
length occurs twice, q apart. Lags are taken in classes that double from one to the next,
each with k-grams of the overlap its runs guarantee:

1. k-grams that occur more than once get a number; those of the next class are pairs of these.
2. Two occurrences whose distance is in the class are a seed on the diagonal of that lag.
3. A seed is extended both ways as far as the words agree. A table with the furthest place
   covered on each lag suppresses further seeds of the same stretch.

Where a k-gram recurs at short distance (a chain inside a run of smaller period), seeds
between two places of one chain are left out, as their lag is a multiple of the smaller
period, and so are those between the inner places of two chains: a run seen from its first
word is never among them. So the seeds stay in proportion to the words, and none that
matters is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import fresh

LEAST_WORDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("n_words", pa.int64()), ("collapsed", pa.string())])
FOUND_TYPE = ("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, n_words: bigint, "
              "collapsed: string>")


def _repeated(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers that occurs more than once; -1 for the others and where either is -1."""
    out = np.full(len(left), -1, np.int64)
    at = np.flatnonzero((left >= 0) & (right >= 0))
    _, number, count = np.unique(left[at] * (right.max(initial=0) + 1) + right[at], return_inverse=True, return_counts=True)
    out[at] = np.where(count[number] > 1, number, -1)
    return out


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) for every place from first[row] to last[row] - 1."""
    size = np.maximum(last - first, 0)
    row = np.repeat(np.arange(len(first)), size)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + first[row]


def _seeds(grams: np.ndarray, k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, place), sorted, of equal k-grams that are low to high - 1 words apart."""
    places = np.flatnonzero(grams >= 0)
    order = np.argsort(grams[places], kind="stable")
    place, gram = places[order], grams[places][order]
    # Occurrences of one k-gram lie within a block of their own on one axis, in the order of the text.
    axis = gram * (2 * len(grams)) + place
    if low < k:  # the first class: so few lags that every pair is a seed
        row, other = _spans(np.searchsorted(axis, axis + low), np.searchsorted(axis, axis + high))
    else:
        near = np.diff(axis, prepend=axis[:1] - k) <= k // 2
        chain = np.cumsum(~near)
        inner = near & np.append(near[1:], False)
        edge = np.flatnonzero(~inner)
        start, end = np.searchsorted(chain, chain[edge]), np.searchsorted(chain, chain[edge], side="right")
        after = _spans(np.maximum(end, np.searchsorted(axis, axis[edge] + low)), np.searchsorted(axis, axis[edge] + high))
        before = _spans(np.searchsorted(axis, axis[edge] - high, side="right"),
                        np.minimum(start, np.searchsorted(axis, axis[edge] - low, side="right")))
        row = np.concatenate([edge[after[0]], before[1]])
        other = np.concatenate([after[1], edge[before[0]]])
    lag, at = place[other] - place[row], place[row]
    order = np.lexsort((at, lag))
    return lag[order], at[order]


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading values of two arrays of one length are equal."""
    at, step = 0, 64
    while at < len(left):
        differ = np.flatnonzero(left[at:at + step] != right[at:at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return len(left)


def _pairs(grams: np.ndarray, apart: int) -> np.ndarray:
    """Longer k-grams, each made of the one at its place and the one `apart` words further."""
    further = np.full(len(grams), -1, np.int64)
    further[:max(0, len(grams) - apart)] = grams[apart:]
    return _repeated(grams, further)


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period, of a text whose words are given as numbers."""
    n, k, size = len(words), max(1, least_words // 2), 1
    if n < max(2, least_words):
        return []
    grams = words
    while size < k:
        step = min(size, k - size)
        grams, size = _pairs(grams, step), size + step
    stretches: dict[tuple[int, int], int] = {}
    low = 1
    while low <= n // 2 and (grams >= 0).any():
        lags, places = _seeds(grams, k, low, 2 * k)
        follows = (np.diff(lags, prepend=-1) == 0) & (np.diff(places, prepend=-1) <= 1)
        covered: dict[int, int] = {}
        for lag, at in zip(lags[~follows].tolist(), places[~follows].tolist()):
            if at < covered.get(lag, 0):
                continue
            start = at - _agreement(words[:at][::-1], words[lag:at + lag][::-1])
            covered[lag] = end = at + _agreement(words[at:n - lag], words[at + lag:])
            if end - start >= max(least_words - lag, lag):
                # Multiples of a period cover the same stretch; the smallest is its period.
                stretches[start, end + lag] = min(lag, stretches.get((start, end + lag), lag))
        grams, low, k = _pairs(grams, k), 2 * k, 2 * k
    return sorted((start, end - start, period) for (start, end), period in stretches.items())


def describe_text(text: str | None, least_words: int = LEAST_WORDS) -> dict:
    """Runs, number of words and collapsed text of one text."""
    words = (text or "").encode().split()  # bytes split at the six ASCII white-space characters alone
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), least_words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return {"runs": [{"start": s, "length": n, "period": p} for s, n, p in runs], "n_words": len(words),
            "collapsed": b" ".join(w for w, kept in zip(words, keep) if kept).decode()}


def periodic_runs(documents: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """`documents` with their runs, number of words, and text without the repeats of any run.

    Words are separated by ASCII white space and compared exactly. `collapsed` leaves out every
    word that some run holds after its first period, and joins the rest by single spaces. A null
    or empty text has no words and no runs. Rows are treated one by one. If `documents` has a
    column called runs, n_words or collapsed, the new one gets underscores in front.
    """

    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([describe_text(t, least_words) for t in texts.to_pylist()], _FOUND)

    found = fresh(documents, "found")
    return (documents.withColumn(found, F.arrow_udf(describe, FOUND_TYPE)(F.col(f"`{text}`")))
            .select(*[F.col(f"`{c}`") for c in documents.columns],
                    *[F.col(found)[name].alias(fresh(documents, name)) for name in ("runs", "n_words", "collapsed")]))


def run_digests(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of runs, its longest run, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    rows = periodic_runs(documents.select(F.col(key).alias(key), F.col(text).alias("text")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (rows.withColumn("longest", longest)
            .select(key, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
                    .alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))
