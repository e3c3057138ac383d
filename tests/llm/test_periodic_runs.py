"""Runs of periodic texts against comparing every word with every later one; all texts are made up."""

import hashlib
import random

import numpy as np

from touchline.llm.periodic_runs import find_runs, periodic_runs, run_digests


def every_run(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at > start and at - start + period >= max(least, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_equals_brute_force():
    rng = random.Random(4)
    for case in range(3000):
        letters = rng.choice([1, 2, 2, 3, 5])
        blocks = [[rng.randrange(letters) for _ in range(rng.randrange(1, 9))] for _ in range(3)]
        words = []
        while len(words) < rng.randrange(1, 100):
            words += rng.choice(blocks) * rng.randrange(1, 6)
            words += words[-rng.randrange(1, 40):] if rng.random() < 0.3 else []
        least = rng.choice([2, 5, 12, 13])
        assert find_runs(np.array(words, np.int64), least) == every_run(words, least), words


def test_seeds_grow_with_the_text():
    # One word a hundred thousand times, and two long stretches of a short period: no pair of places for every lag.
    assert find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]
    halves = np.tile([0, 1], 5000)
    runs = find_runs(np.concatenate([halves, [2], halves, [2], halves]))
    assert (0, 30002, 10001) in runs and len(runs) == 4


def test_odd_rows(spark):
    song = "la la la " * 5
    rows = [(1, song, "a"), (1, song, "a"), (2, "", "b"), (3, None, "c"), (None, "one two three", "d"), (4, "a b " * 12, "e")]
    table = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = periodic_runs(table).collect()
    assert [r.runs for r in got] == [r[2] for r in rows]
    assert [r.collapsed for r in got] == ["la", "la", "", "", "one two three", "a b"]
    assert [[tuple(run) for run in r._runs] for r in got] == [[(0, 15, 1)]] * 2 + [[]] * 3 + [[(0, 12, 1)]]
    assert periodic_runs(table.limit(0)).count() == 0


def test_digests(spark):
    table = spark.createDataFrame([(1, " ".join("abc" * 4) + " x " + "y " * 12), (2, "a b")], "doc_id int, text string")
    one, two = run_digests(table).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 12, 3, 4000)
    assert one.runs_sha256 == hashlib.sha256(b"0,12,3\n13,12,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c x y").hexdigest()
    assert (two.n_runs, two.start, two.runs_sha256) == (0, None, hashlib.sha256(b"").hexdigest())
