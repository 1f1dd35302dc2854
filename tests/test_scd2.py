import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.operators.scd2 import scd2_merge

T = dt.datetime
START = T(2022, 1, 1)
END = T(2100, 1, 1)


def _changes(spark, rows):
    return spark.createDataFrame(rows, "k string, t timestamp_ntz, tie string, name string")


def _merge(spark, history, rows):
    return scd2_merge(
        history, _changes(spark, rows), ["k"], ["name"], "t", ["tie"], F.lit(START), F.lit(END)
    )


def _versions(df):
    return sorted((r["id"], r["name"], r["active_from"], r["active_to"]) for r in df.collect())


def test_cases_applied_one_batch_at_a_time(spark):
    ms = dt.timedelta(milliseconds=1)
    h = _merge(spark, None, [("r", T(2022, 3, 1), "a", "A")])
    assert _versions(h) == [(1, "A", START, END)]
    h = _merge(spark, h, [("r", T(2022, 4, 1), "a", "A")])
    assert _versions(h) == [(1, "A", START, END)]
    h = _merge(spark, h, [("r", T(2022, 6, 1), "a", "B")])
    assert _versions(h) == [(1, "A", START, T(2022, 6, 1) - ms), (2, "B", T(2022, 6, 1), END)]
    h = _merge(spark, h, [("r", T(2022, 6, 1), "b", "C")])
    assert _versions(h) == [(1, "A", START, T(2022, 6, 1) - ms), (2, "C", T(2022, 6, 1), END)]
    h = _merge(spark, h, [("r", T(2022, 5, 1), "a", "D")])
    assert _versions(h) == [
        (1, "A", START, T(2022, 5, 1) - ms),
        (2, "C", T(2022, 6, 1), END),
        (3, "D", T(2022, 5, 1), T(2022, 6, 1) - ms),
    ]


def test_one_batch_equals_sequential(spark):
    ms = dt.timedelta(milliseconds=1)
    rows = [
        ("r", T(2022, 3, 1), "a", "A"),
        ("r", T(2022, 4, 1), "a", "A"),
        ("r", T(2022, 6, 1), "a", "B"),
        ("r", T(2022, 6, 1), "b", "C"),
        ("s", T(2022, 2, 1), "a", None),
        ("s", T(2022, 2, 2), "a", "X"),
        ("s", T(2022, 2, 3), "a", None),
        ("u", T(2022, 7, 1), "a", "P"),
        ("u", T(2022, 7, 1), "b", "Q"),
        ("u", T(2022, 7, 1), "c", "P"),
    ]
    got = {(r["k"], r["name"], r["active_from"], r["active_to"]) for r in _merge(spark, None, rows).collect()}
    assert got == {
        ("r", "A", START, T(2022, 6, 1) - ms),
        ("r", "C", T(2022, 6, 1), END),
        ("s", None, START, T(2022, 2, 2) - ms),
        ("s", "X", T(2022, 2, 2), T(2022, 2, 3) - ms),
        ("s", None, T(2022, 2, 3), END),
        ("u", "P", START, T(2022, 7, 1) - ms),
        ("u", "P", T(2022, 7, 1), END),
    }
