"""How athletes and teams develop from Games to Games, from the cleaned entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import is_medal, safe_ratio


def age_at_peak(entries: DataFrame) -> DataFrame:
    """Per sport, sex and decade: medals won with a known age, the age that won most, and the mean age.

    Of ages with equally many medals the youngest counts. The shift compares
    the mean with that of the group's previous decade with medals; it is null
    for the first one. Medals count once per entry, so each member of a team
    counts.
    """
    decade = (F.floor(F.col("Year") / 10) * 10).cast("int").alias("decade")
    won = entries.where((is_medal("Medal") == 1) & F.col("Age").isNotNull())
    # ages are few, so the groups are small before anything is compared
    ages = won.groupBy("Sport", "Sex", decade, "Age").agg(F.count("*").alias("n"))
    groups = ages.groupBy("Sport", "Sex", "decade").agg(
        F.sum("n").alias("medals"),
        F.min(F.struct(-F.col("n"), F.col("Age").cast("int").alias("age")))["age"].alias("peak_age"),
        (F.sum(F.col("n") * F.col("Age")) / F.sum("n")).alias("mean_age"),
    )
    earlier = F.lag("mean_age").over(Window.partitionBy("Sport", "Sex").orderBy("decade"))
    return groups.withColumn("mean_age_shift", F.col("mean_age") - earlier)


def team_continuity(entries: DataFrame) -> DataFrame:
    """Per code, sport and Games: people, those already entered at the code's previous Games, and both medal counts.

    The previous Games are the latest earlier ones of the same season at which
    the code entered the sport; the first ones have no row. People count once,
    and only where they were entered for the same code and sport.
    """
    team = ["NOC", "Sport", "Season"]
    people = entries.where("NOC is not null").groupBy(*team, "Year", "ID").agg(F.sum(is_medal("Medal")).alias("won"))
    # a person's Games with a team are few, so the window holds a handful of rows
    before = F.lag("Year").over(Window.partitionBy(*team, "ID").orderBy("Year"))
    people = people.withColumn("last_entered", before)
    squads = people.groupBy(*team, "Year", "last_entered").agg(F.count("*").alias("people"), F.sum("won").alias("won"))
    games = squads.groupBy(*team, "Year").agg(
        F.sum("people").alias("people"), F.sum("won").cast("bigint").alias("medals"),
        F.collect_list(F.struct("last_entered", "people")).alias("origins"),
    )
    order = Window.partitionBy(*team).orderBy("Year")
    games = games.withColumn("previous_year", F.lag("Year").over(order)).withColumn("previous_medals", F.lag("medals").over(order))
    same = F.filter("origins", lambda o: o["last_entered"] == F.col("previous_year"))
    returning = F.aggregate(same, F.lit(0).cast("bigint"), lambda n, o: n + o["people"])
    return games.where("previous_year is not null").select(
        *team, "Year", "previous_year", "people", returning.alias("returning"),
        safe_ratio(returning, "people").alias("returning_share"), "medals", "previous_medals",
    )
