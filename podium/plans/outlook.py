"""What comes next: the medals that a code can expect at the latest Games."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..domain import INDICATOR_COLUMNS
from ..functions.expressions import is_medal
from ..operators.sizing import materialize
from .panel import by_code_year

#: Weight of the penalty that holds a forecast close to the previous count unless the past speaks against it.
PENALTY = 0.5


def medal_forecast(entries: DataFrame, clean: DataFrame) -> DataFrame:
    """Per (Season, NOC) with earlier entries: medals expected at the season's latest Games, beside actual and previous ones.

    For every past Games the change in medals since the Games before is
    explained by how far that count was from the code's usual one, and by the
    latest earlier value of each indicator. The fit is robust, so a few great
    powers don't drive it. The latest Games have no part in it. Missing
    indicators count as average. Without enough past Games to learn from, the
    previous count is the forecast.
    """
    # written, as the entries would otherwise be cleaned anew for each of its uses
    won = materialize(entries.groupBy("Season", "Year", "NOC").agg(F.sum(is_medal()).alias("medals")), "medals-won")
    medals = won.where("NOC is not null")
    # a row per Games; codes that missed one have 0 medals there
    games = won.select("Season", "Year").distinct()
    games = games.withColumn("latest", F.col("Year") == F.max("Year").over(Window.partitionBy("Season")))
    codes = medals.join(games, ["Season", "Year"]).where("not latest").groupBy("Season", "NOC").agg(F.min("Year").alias("first"))
    counts = codes.join(games, "Season").where("Year >= first").join(medals, ["Season", "Year", "NOC"], "left").na.fill(0, ["medals"])
    past = Window.partitionBy("Season", "NOC").orderBy("Year")
    cases = counts.select(
        "Season", "NOC", "Year", "latest", "medals", F.lag("medals").over(past).alias("previous"),
        F.avg("medals").over(past.rowsBetween(Window.unboundedPreceding, -1)).alias("usual"),
    ).where("previous is not null")

    known = by_code_year(clean)
    scaled = [
        F.coalesce(F.try_divide(F.col(c) - F.avg(c).over(Window.partitionBy("Year")), F.stddev_pop(c).over(Window.partitionBy("Year"))), F.lit(0.0)).alias(c)
        for c in INDICATOR_COLUMNS
    ]
    known = known.select("NOC", F.col("Year").alias("known"), F.struct(*scaled).alias("values"))
    before = cases.select("NOC", "Year").distinct().join(known, "NOC").where("known < Year")
    values = before.groupBy("NOC", "Year").agg(F.max_by("values", "known").alias("values"))
    cases = materialize(cases.join(values, ["NOC", "Year"], "left").select(
        "Season", "NOC", "Year", "latest", "medals", "previous",
        (F.col("medals") - F.col("previous")).cast("double").alias("change"), (F.col("usual") - F.col("previous")).alias("return"),
        *[F.coalesce(F.col("values")[c], F.lit(0.0)).alias(c) for c in INDICATOR_COLUMNS],
    ), "forecast-cases")

    learnt = cases.where("not latest")
    expected = F.col("previous").cast("double")
    result = cases.where("latest")
    if learnt.count() > 10 * len(INDICATOR_COLUMNS) and learnt.select("change").distinct().count() > 1:
        vectors = VectorAssembler(inputCols=["return", *INDICATOR_COLUMNS], outputCol="inputs")
        fit = LinearRegression(featuresCol="inputs", labelCol="change", predictionCol="forecast", loss="huber", regParam=PENALTY)
        result = fit.fit(vectors.transform(learnt)).transform(vectors.transform(result))
        expected = F.greatest(F.lit(0.0), expected + F.col("forecast"))
    return result.select(
        "Season", "NOC", "Year", "medals", F.col("previous").alias("previous_medals"), expected.alias("expected_medals")
    )
