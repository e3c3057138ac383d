"""Column functions: names, dates, exact rounding, distributed numbering."""

import datetime as dt

from pyspark.sql import functions as F

from touchline.functions import dates, names, ratios
from touchline.functions.ordering import dense_number


def test_trim_removes_every_unicode_space(spark):
    rows = [("\t Vörnstad SK ",), ("　O'Kerrin  Athletic ",), (" ",), (None,), ("​X",)]
    out = spark.createDataFrame(rows, "n string").select(names.trim_name("n").alias("t")).collect()
    assert [r.t for r in out] == ["Vörnstad SK", "O'Kerrin  Athletic", "", None, "​X"]


def test_trim_is_idempotent(spark):
    df = spark.createDataFrame([(" a b ",)], "n string")
    once = df.select(names.trim_name("n").alias("n"))
    assert once.select(names.trim_name("n")).first()[0] == once.first()[0] == "a b"


def test_repair_whole_value_only(spark):
    rows = [("Preussen Munster",), ("PreuÃŸen MÃ¼nster",), ("KingÂ’s Lynn",), ("Voernstad SK",),
            ("VÃ¶rnstad SK",), ("OÂ’Kerrin Athletic",), ("Preussen Munster II",), ("voernstad sk",), (None,)]
    out = spark.createDataFrame(rows, "n string").select(names.repair_name("n").alias("r")).collect()
    assert [r.r for r in out] == ["Preußen Münster", "Preußen Münster", "King's Lynn", "Vörnstad SK",
                                  "Vörnstad SK", "O'Kerrin Athletic", "Preussen Munster II", "voernstad sk", None]


def test_strict_date_parse(spark):
    rows = [("2021-02-28",), ("2021-02-30",), ("31/12/2019",), ("TBD",), ("2021-2-3",), ("2999-01-01",), (None,),
            (" 2021-02-28",)]
    out = spark.createDataFrame(rows, "s string").select(dates.parse_match_date("s").alias("d")).collect()
    assert [r.d for r in out] == [dt.date(2021, 2, 28), None, None, None, None, dt.date(2999, 1, 1), None, None]


def test_season_labels(spark):
    cases = [("2019-06-30", "AUG_MAY", "2018-19"), ("2019-07-01", "AUG_MAY", "2019-20"),
             ("1999-08-01", "AUG_MAY", "1999-00"), ("2020-07-31", "AUG_MAY", "2019-20"),
             ("2020-08-01", "AUG_MAY", "2020-21"), ("2020-07-15", "CALENDAR", "2020"),
             ("2020-07-15", "Calendar", "2019-20"), ("2009-12-31", "AUG_MAY", "2009-10")]
    df = spark.createDataFrame([(dt.date.fromisoformat(d), s) for d, s, _ in cases], "d date, s string")
    got = [r[0] for r in df.select(dates.season_label("d", "s")).collect()]
    assert got == [c[2] for c in cases]


def test_date_key_and_utc_day(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),)], "d date")
    assert df.select(dates.date_key("d")).first()[0] == 20200229
    ts = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert ts.select(dates.utc_date("t")).first()[0] == dt.date(2020, 1, 1)


def test_exact_rounding_half_away_from_zero(spark):
    rows = [(1001, 2000, 3, 0.501), (1, 2, 0, 1.0), (-1, 2, 0, -1.0), (0, 5, 2, 0.0), (5, 0, 2, None),
            (None, 3, 2, None), (49999, 10000000, 2, 0.0), (5, 1000, 2, 0.01), (2, 3, 3, 0.667)]
    df = spark.createDataFrame([r[:3] for r in rows], "n long, d long, s int")
    for (n, d, s, want), row in zip(rows, df.collect()):
        got = spark.range(1).select(ratios.rounded_ratio(F.lit(n).cast("long"), F.lit(d).cast("long"), s)).first()[0]
        assert got == want, (n, d, s)


def test_dense_number_matches_a_sort(spark):
    # Keys with ties on the bucket value and many buckets.
    data = [(i % 37, (i * 7919) % 1000, i) for i in range(2000)]
    df = spark.createDataFrame(data, "a int, b int, c int")
    numbered = dense_number(df, ["a", "b", "c"], F.col("a"), "k", start=5, buckets=16).collect()
    expected = {t: i + 5 for i, t in enumerate(sorted(data))}
    assert {(r.a, r.b, r.c): r.k for r in numbered} == expected


def test_dense_number_on_empty_input(spark):
    df = spark.createDataFrame([], "a long")
    assert dense_number(df, ["a"], F.col("a"), "k").count() == 0


def test_running_sums_split_a_hot_group(spark):
    # One group holds most rows; the answer must equal a plain cumulative sum.
    import itertools
    data = [("hot", i // 3, i, i % 5) for i in range(3000)] + [("cold", i, i, 1) for i in range(20)]
    df = spark.createDataFrame(data, "g string, d int, pos long, v int")
    from touchline.functions.ordering import running_sums
    out = running_sums(df, ["g"], ["d", "pos"], {"total": F.col("v")}, pieces=7).collect()
    got = {(r.g, r.pos): r.total for r in out}
    want = {}
    for g, rows in itertools.groupby(sorted(data, key=lambda r: (r[0], r[1], r[2])), key=lambda r: r[0]):
        acc = 0
        for row in rows:
            acc += row[3]
            want[(g, row[2])] = acc
    assert got == want
