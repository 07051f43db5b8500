"""Column expressions on small rows, including nulls and odd spellings."""

from pyspark.sql import functions as F

from podium.functions import expressions as X


def test_capitalize_treats_text_as_one_word(spark):
    df = spark.createDataFrame([("gOLD medal",), ("silver",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(X.capitalize("v")).collect()]
    assert got == ["Gold medal", "Silver", "", None]


def test_medal_flags_and_scores(spark):
    df = spark.createDataFrame(
        [("Gold",), ("silver",), ("BRONZE",), ("NA",), (None,), ("Golden",)], "m string"
    )
    got = df.select(X.is_medal("m"), X.medal_score("m")).collect()
    assert [tuple(r) for r in got] == [(1, 3), (1, 2), (1, 1), (0, 0), (0, 0), (0, 0)]


def test_truncate_int_goes_toward_zero_and_keeps_nulls(spark):
    df = spark.createDataFrame([(23.9,), (-1.5,), (None,)], "v double")
    assert [r[0] for r in df.select(X.truncate_int("v")).collect()] == [23, -1, None]


def test_safe_ratio_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 2), (3, None)], "a int, b int")
    got = [r[0] for r in df.select(X.safe_ratio("a", "b")).collect()]
    assert got == [0.25, None, None, None]


def test_map_values_default_for_miss_and_null(spark):
    df = spark.createDataFrame([("a",), ("z",), (None,)], "v string")
    got = [r[0] for r in df.select(X.map_values("v", {"a": 5}, -1)).collect()]
    assert got == [5, -1, -1]


def test_membership_flag(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "v string")
    got = [r[0] for r in df.select(X.membership_flag(F.col("v"), ["x"])).collect()]
    assert got == [1, 0, 0]
