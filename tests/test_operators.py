"""Generic operators checked against brute-force Python on small rows."""

import math

import pytest
from pyspark.sql import functions as F

from podium.operators import aggregates, cleaning, dimension, impute, joins, stats
from podium.operators.aggregates import keep_first
from podium.operators.repeats import drop_repeats, split_repeats
from podium.operators.sizing import sized_broadcast

from .conftest import assert_same_rows


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, v) for v in r)) if order is None else out


def test_impute_fills_nulls_with_group_median_only(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", None), ("a", 3.0), ("a", 10.0), ("b", None), (None, None), (None, 7.0)],
        "g string, v double",
    )
    out = impute.impute(df, {"v": "median"}, ["g"], flag="filled")
    got = rows(out.select("g", "v", "filled"))
    # group a median over present values 1, 3, 10 is 3; group b has no value;
    # a null group key finds no statistics
    assert got == rows(spark.createDataFrame(
        [("a", 1.0, False), ("a", 3.0, True), ("a", 3.0, False), ("a", 10.0, False),
         ("b", None, False), (None, None, False), (None, 7.0, False)],
        "g string, v double, filled boolean"))


def test_impute_cascade_sees_earlier_levels(spark):
    df = spark.createDataFrame(
        [("s", "e1", 2.0), ("s", "e1", None), ("s", "e2", None), ("s", "e2", None), ("s", "e1", 4.0)],
        "s string, e string, v double",
    )
    out = impute.impute_cascade(df, "v", [["s", "e"], ["s"]], "mean", flags=["f1", "f2"])
    got = sorted(tuple(r) for r in out.select("e", "v", "f1", "f2").collect())
    # level one fills e1 with 3; level two sees 2, 3, 4 for sport s and fills e2 with 3
    assert got == sorted([("e1", 2.0, False, False), ("e1", 3.0, True, False), ("e1", 4.0, False, False),
                          ("e2", 3.0, False, True), ("e2", 3.0, False, True)])


def test_impute_rejects_unknown_statistic(spark):
    df = spark.createDataFrame([("a", 1.0)], "g string, v double")
    with pytest.raises(ValueError):
        impute.impute(df, {"v": "mode"}, ["g"])


def test_widen_one_column_per_series_and_rejects_repeats(spark):
    long = spark.createDataFrame(
        [("X", 2000, "p", 1.0), ("X", 2000, "q", 2.0), ("Y", 2001, "q", None)],
        "c string, y int, n string, v double",
    )
    wide = joins.widen(long, ["c", "y"], "n", "v", {"p": "P", "q": "Q", "r": "R"})
    assert wide.columns == ["c", "y", "P", "Q", "R"]
    assert rows(wide) == [("X", 2000, 1.0, 2.0, None), ("Y", 2001, None, None, None)]
    dup = long.union(spark.createDataFrame([("X", 2000, "p", 5.0)], long.schema))
    with pytest.raises(Exception, match="repeated key"):
        joins.widen(dup, ["c", "y"], "n", "v", {"p": "P"}).collect()


def test_backfill_and_enrich_keep_present_values_and_unmatched_rows(spark):
    df = spark.createDataFrame([("A", None), ("B", "kept"), ("C", None)], "k string, v string")
    lk = spark.createDataFrame([("A", "from-a"), ("B", "from-b")], "k string, v string")
    assert rows(joins.backfill(df, lk, "k", "v")) == [("A", "from-a"), ("B", "kept"), ("C", None)]
    extra = spark.createDataFrame([("A", 1), ("A", 2)], "k string, n int")
    assert rows(joins.enrich(df, extra, "k", ["n"])) == [("A", None, 1), ("A", None, 2),
                                                         ("B", "kept", None), ("C", None, None)]


def test_lookup_key_matches_null_to_null(spark):
    fact = spark.createDataFrame([("a", None), ("a", "x"), ("b", "x")], "p string, q string")
    dim = spark.createDataFrame([("a", None, 1), ("a", "x", 2)], "p string, q string, id long")
    got = rows(joins.lookup_key(fact, dim, ["p", "q"], "id"))
    assert sorted(got, key=str) == sorted([("a", None, 1), ("a", "x", 2), ("b", "x", None)], key=str)
    strict = rows(joins.lookup_key(fact, dim, ["p", "q"], "id", null_safe=False))
    assert ("a", None, None) in strict


def test_restrict_to_domains_tests_columns_independently(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1), ("C", 9)], "k string, y int")
    other = spark.createDataFrame([("A", 2), ("B", 1)], "k string, y int")
    assert rows(joins.restrict_to_domains(df, other, ["k", "y"])) == [("A", 1), ("A", 2), ("B", 1)]


def test_cleaning_steps(spark):
    df = spark.createDataFrame([("A", "x"), ("", "y"), (None, "z"), ("UNK", "w")], "k string, v string")
    assert rows(cleaning.require_keys(df, ["k"], empty_is_null=True)) == [("A", "x"), ("UNK", "w")]
    # a null code is not one of the excluded values, so it stays
    assert rows(cleaning.exclude_values(df, "k", ["UNK"])) == [("", "y"), ("A", "x"), (None, "z")]
    assert ("A", "new") in rows(cleaning.override(df, "k", "v", {"A": "new"}))
    filled = cleaning.fill_constant(spark.createDataFrame([(None,), ("v",)], "v string"), {"v": "none"})
    assert rows(filled) == [("none",), ("v",)]


def test_first_per_key_and_keep_first(spark):
    df = spark.createDataFrame(
        [("N", "zed", 1), ("N", "abc", 5), ("N", None, 0), ("M", None, 3)], "k string, v string, o int"
    )
    got = dict(rows(aggregates.first_per_key(df, ["k"], "v", ["v", "o"])))
    assert got.get("N") == "abc" and got.get("M") is None


def test_dimension_numbering_is_dense_and_ordered(spark):
    df = spark.createDataFrame([("b", 3), ("a", 1), ("b", 2), ("c", 2)], "k string, o int")
    got = rows(dimension.number_by_first_seen(df, ["k"], "o", "id"))
    # first appearance: a at 1, b at 2, c at 2 (ties broken by the key)
    assert sorted(got) == [(1, "a"), (2, "b"), (3, "c")]


def test_pearson_matches_brute_force(spark):
    data = [(1.0, 2.0), (2.0, 4.5), (3.0, 5.5), (4.0, None), (5.0, 11.0)]
    df = spark.createDataFrame([("g",) + r for r in data], "g string, y double, x double")
    got = stats.pearson(df, ["y"], ["x"], by=["g"]).collect()[0]
    pairs = [(y, x) for y, x in data if x is not None]
    n = len(pairs)
    my = sum(p[0] for p in pairs) / n
    mx = sum(p[1] for p in pairs) / n
    sxy = sum((y - my) * (x - mx) for y, x in pairs)
    sxx = sum((x - mx) ** 2 for _, x in pairs)
    syy = sum((y - my) ** 2 for y, _ in pairs)
    assert got["n"] == n
    assert math.isclose(got["r"], sxy / math.sqrt(sxx * syy), rel_tol=1e-12)


def test_pearson_null_for_constant_or_single_pair(spark):
    df = spark.createDataFrame([("a", 1.0, 3.0), ("a", 2.0, 3.0), ("b", 1.0, 1.0)], "g string, y double, x double")
    got = {r["g"]: r["r"] for r in stats.pearson(df, ["y"], ["x"], by=["g"]).collect()}
    assert got == {"a": None, "b": None}


def test_sized_broadcast_falls_back_beyond_bound(spark):
    df = spark.range(10)
    small = sized_broadcast(df, max_rows=100)
    big = sized_broadcast(df, max_rows=5)
    plan_small = small.join(spark.range(1000), "id")._jdf.queryExecution().optimizedPlan().toString()
    plan_big = big.join(spark.range(1000), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan_small.lower()
    assert "broadcast" not in plan_big.lower()


def test_median_cascade_equals_level_by_level(spark):
    import random

    rnd = random.Random(7)
    data = [
        (rnd.choice(["s1", "s2", None]), rnd.choice(["e1", "e2", "e3", None]), rnd.choice([2000, 2004, None]),
         rnd.choice([None, None, float(rnd.randint(15, 40)), float(rnd.randint(15, 40)) + 0.5]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(data, "s string, e string, y int, v double")
    levels = [["s", "e", "y"], ["s"]]
    fast = impute.impute_cascade(df, "v", levels, "median", flags=["f1", "f2"])
    slow = df
    for by, flag in zip(levels, ["f1", "f2"]):
        slow = impute.impute(slow, {"v": "median"}, by, flag=flag)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, fast.collect()), key=key) == sorted(map(tuple, slow.collect()), key=key)


def test_only_rows_that_may_have_repeats_are_compared_in_full(spark):
    rows = [(i, None if i % 3 else "x", i) for i in range(2000)] + [(i, None if i % 3 else "x", 5000 - i) for i in range(20)]
    df = spark.createDataFrame(rows, "a long, b string, line long").repartition(4)
    single, others = split_repeats(df, ["a", "b"])
    assert 40 <= others.count() < 200 and single.count() + others.count() == len(rows)
    assert single.where("a < 20").isEmpty()
    assert_same_rows(drop_repeats(df, ["a", "b"], "line").collect(), keep_first(df, ["a", "b"], "line").collect())
    # with a single place for all digests every row is compared
    assert split_repeats(df, ["a", "b"], max_places=1)[0].isEmpty()


def test_rows_without_repeats_and_fully_repeated_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (None, "b")], "a int, b string").withColumn("line", F.lit(7))
    for rows in (df, df.union(df), df.limit(0)):
        assert_same_rows(drop_repeats(rows, ["a", "b"], "line").collect(), df.collect() if not rows.isEmpty() else [])
