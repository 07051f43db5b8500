"""Analyses over the cleaned entries, the participation panel and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..domain import INDICATOR_COLUMNS
from ..functions.expressions import is_medal, medal_label, safe_ratio
from ..operators.distinct import count_members_to_date, summarise_members
from ..operators.medians import group_medians
from ..operators.sizing import sized_broadcast
from ..operators.stats import pearson
from .evidence import evidence
from .star import Star

MEASURES = ["medals", "score", "participants"]


def _attach(fact: DataFrame, dim: DataFrame, key: str, cols: list[str], how: str = "left") -> DataFrame:
    side = sized_broadcast(dim.select(F.col(key).alias("__dk"), *cols))
    return fact.join(side, fact[key] == side["__dk"], how).drop("__dk")


def country_year_results(star: Star) -> DataFrame:
    """Entry-fact results per (id_country, id_date): medals, score, distinct athletes."""
    return star.fact_athlete.filter(F.col("id_country").isNotNull() & F.col("id_date").isNotNull()).groupBy(
        "id_country", "id_date"
    ).agg(
        F.sum("is_medalist").cast("bigint").alias("medals"),
        F.sum("score_pondere").cast("bigint").alias("score"),
        F.count_distinct("id_athlete").cast("bigint").alias("athletes"),
    )


def performance_indicator_panel(star: Star) -> DataFrame:
    """One row per country-year of the world fact with its sporting results."""
    res = country_year_results(star)
    rows = star.fact_world.join(res, on=["id_country", "id_date"], how="left")
    rows = _attach(rows, star.dim_country, "id_country", ["NOC", "region"])
    rows = _attach(rows, star.dim_date, "id_date", ["Year"])
    return rows.select(
        "NOC", "region", "Year",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ["medals", "score", "athletes"]],
        "nbr_partic_femmes", "nbr_partic_hommes", *INDICATOR_COLUMNS,
    )


def _correlation_grain(star: Star) -> DataFrame:
    res = country_year_results(star)
    rows = star.fact_world.join(res, on=["id_country", "id_date"], how="left")
    return rows.select(
        "id_country",
        "id_date",
        F.coalesce(F.col("medals"), F.lit(0)).alias("medals"),
        F.coalesce(F.col("score"), F.lit(0)).alias("score"),
        (F.col("nbr_partic_femmes") + F.col("nbr_partic_hommes")).alias("participants"),
        *INDICATOR_COLUMNS,
    )


def indicator_correlation(star: Star) -> DataFrame:
    """Pearson r of each measure with each indicator over all country-years."""
    return pearson(_correlation_grain(star), MEASURES, INDICATOR_COLUMNS)


def indicator_correlation_by_country(star: Star) -> DataFrame:
    """Pearson r of each measure with each indicator within each code's country-years."""
    grain = _attach(_correlation_grain(star), star.dim_country, "id_country", ["NOC"])
    return pearson(grain, MEASURES, INDICATOR_COLUMNS, by=["NOC"])


def indicator_evidence(star: Star) -> DataFrame:
    """Rank correlation, interval and within-country correlation of each measure with each indicator."""
    grain = _attach(_correlation_grain(star), star.dim_country, "id_country", ["NOC"])
    grain = _attach(grain, star.dim_date, "id_date", ["Year"])
    pairs = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(i).alias("indicator"), F.col(m).cast("double").alias("y"), F.col(i).alias("x"))
        for m in MEASURES for i in INDICATOR_COLUMNS
    ])
    return evidence(grain.select(F.col("NOC").alias("unit"), F.col("Year").alias("time"), F.inline(pairs)))


def medal_table_by_games(entries: DataFrame) -> DataFrame:
    """Gold, silver and bronze rows per (Year, Season, NOC); team medals count per member."""
    m = medal_label("Medal")
    t = entries.filter(F.col("NOC").isNotNull()).groupBy("Year", "Season", "NOC").agg(
        F.count_if(m == "Gold").alias("gold"),
        F.count_if(m == "Silver").alias("silver"),
        F.count_if(m == "Bronze").alias("bronze"),
    )
    t = t.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    return t.filter(F.col("total") > 0)


def top_countries_by_score(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` codes with the highest all-time weighted score, ranked 1..n."""
    rows = _attach(star.fact_athlete, star.dim_country, "id_country", ["NOC"], how="inner")
    per = rows.groupBy("NOC").agg(
        F.sum("score_pondere").cast("bigint").alias("weighted_score"),
        F.sum("is_medalist").cast("bigint").alias("total_medals"),
    )
    order = [F.col("weighted_score").desc(), F.col("total_medals").desc(), F.col("NOC").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "NOC", "weighted_score", "total_medals")


def top_countries_by_score_per_year(star: Star, n: int = 5) -> DataFrame:
    """Per Games year, the ``n`` codes with the highest positive weighted score."""
    rows = _attach(star.fact_athlete, star.dim_country, "id_country", ["NOC"], how="inner")
    rows = _attach(rows, star.dim_date, "id_date", ["Year"], how="inner")
    per = rows.groupBy("Year", "NOC").agg(F.sum("score_pondere").cast("bigint").alias("weighted_score"))
    per = per.filter(F.col("weighted_score") > 0)
    w = Window.partitionBy("Year").orderBy(F.col("weighted_score").desc(), F.col("NOC").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("Year", "rank", "NOC", "weighted_score")


def athlete_career_summary(star: Star) -> DataFrame:
    """Per athlete: entries, Games years, first and last year, medals, golds, score."""
    gold = star.dim_medal.filter(F.col("type_medal") == "Gold").select(F.min("id_medal")).scalar()
    rows = _attach(star.fact_athlete.filter(F.col("id_athlete").isNotNull()), star.dim_date, "id_date", ["Year"])
    return rows.groupBy("id_athlete").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("Year").alias("games_years"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.sum("is_medalist").cast("bigint").alias("medals"),
        F.count_if(F.col("id_medal") == gold).alias("golds"),
        F.sum("score_pondere").cast("bigint").alias("score"),
    )


def multi_country_athletes(entries: DataFrame) -> DataFrame:
    """People entered under two or more codes, with their first and last Games year."""
    per = entries.groupBy("ID").agg(
        F.count_distinct("NOC").alias("countries"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
    )
    return per.filter(F.col("countries") >= 2)


def female_share_by_year(panel: DataFrame) -> DataFrame:
    """Female and male entries per Games year from the panel, and the female share."""
    per = panel.groupBy("Year").agg(
        F.sum("nbr_partic_femmes").cast("bigint").alias("women"),
        F.sum("nbr_partic_hommes").cast("bigint").alias("men"),
    )
    return per.withColumn("female_share", safe_ratio("women", F.col("women") + F.col("men")))


def female_share_by_sport(entries: DataFrame) -> DataFrame:
    """Female and male entries and the female share per (Sport, Year)."""
    per = entries.filter(F.col("Sex").isin("F", "M")).groupBy("Sport", "Year").agg(
        F.count_if(F.col("Sex") == "F").alias("women"),
        F.count_if(F.col("Sex") == "M").alias("men"),
    )
    return per.withColumn("female_share", safe_ratio("women", F.col("women") + F.col("men")))


def medal_share_by_country_year(star: Star) -> DataFrame:
    """Each known code's share of the medals of a Games year."""
    rows = _attach(star.fact_athlete, star.dim_date, "id_date", ["Year"])
    rows = _attach(rows, star.dim_country, "id_country", ["NOC"])
    per = rows.groupBy("Year", "NOC").agg(F.sum("is_medalist").cast("bigint").alias("medals"))
    # the window adds up one row per code, those without a known code included
    shares = per.withColumn("share", safe_ratio("medals", F.sum("medals").over(Window.partitionBy("Year"))))
    return shares.filter(F.col("NOC").isNotNull() & (F.col("medals") > 0))


def event_lifespan(star: Star) -> DataFrame:
    """Per event: first and last Games year, Games years and entries."""
    rows = _attach(star.fact_athlete.filter(F.col("id_event").isNotNull()), star.dim_date, "id_date", ["Year"])
    per = rows.groupBy("id_event").agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count_distinct("Year").alias("games_years"),
        F.count(F.lit(1)).alias("entries"),
    )
    per = _attach(per, star.dim_event, "id_event", ["Event", "Season", "Sport"])
    return per.select("id_event", "Event", "Season", "Sport", "first_year", "last_year", "games_years", "entries")


def age_profile_by_sport(entries: DataFrame) -> DataFrame:
    """Per (Sport, Sex): ages present, minimum, maximum, exact median and mean."""
    return entries.groupBy("Sport", "Sex").agg(
        F.count("Age").alias("with_age"),
        F.min("Age").alias("min_age"),
        F.max("Age").alias("max_age"),
        F.median("Age").cast("double").alias("median_age"),
        F.avg("Age").alias("mean_age"),
    )


def age_quantiles_by_sport_approx(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per sport; rank error at most 1/accuracy of the group.

    The quantile sketch merges map-side, so a sport holding a third of the
    rows costs no more memory than a small one.
    """
    q = F.percentile_approx("Age", [0.25, 0.5, 0.75], accuracy)
    per = entries.groupBy("Sport").agg(F.count("Age").alias("with_age"), q.alias("__q"))
    return per.select(
        "Sport", "with_age",
        *[F.col("__q")[i].cast("int").alias(name) for i, name in enumerate(["q25", "q50", "q75"])]
    )


def distinct_athletes_by_year_approx(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people per Games year (HyperLogLog++, relative error ``rsd``)."""
    return entries.groupBy("Year").agg(F.approx_count_distinct("ID", rsd).cast("bigint").alias("athletes"))


def distinct_athletes_by_country_year(entries: DataFrame) -> DataFrame:
    """Exact distinct people and entries per (NOC, Year), seasons pooled."""
    return entries.filter(F.col("NOC").isNotNull()).groupBy("NOC", "Year").agg(
        F.count_distinct("ID").alias("athletes"),
        F.count(F.lit(1)).alias("entries"),
    )


def games_summary(entries: DataFrame) -> DataFrame:
    """Per (Year, Season): entries, people, codes, sports, events and medal entries."""
    m = medal_label("Medal")
    return entries.groupBy("Year", "Season").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("ID").alias("athletes"),
        F.count_distinct("NOC").alias("countries"),
        F.count_distinct("Sport").alias("sports"),
        F.count_distinct("Event", "Sport").alias("events"),
        F.count_if(m.isin("Gold", "Silver", "Bronze")).alias("medal_entries"),
    )


def athlete_id_conflicts(entries: DataFrame) -> DataFrame:
    """Person ids seen with two or more (Name, Sex) spellings; nulls compare equal."""
    per = entries.groupBy("ID").agg(
        F.count_distinct(F.struct("Name", "Sex")).alias("variants"),
        F.count(F.lit(1)).alias("entries"),
    )
    return per.filter(F.col("variants") >= 2)


def medal_streaks(entries: DataFrame) -> DataFrame:
    """Per code, the longest run of consecutive Games of one season with a medal at each.

    The Games of a season are the years found with it, whatever the code, so
    years without Games break no run, and Games that a code missed do. Of
    equally long runs the earliest counts, then the season first in order.
    """
    games = entries.select("Season", "Year").distinct().withColumn(
        "__no", F.row_number().over(Window.partitionBy("Season").orderBy("Year")))
    wins = entries.filter((is_medal("Medal") == 1) & F.col("NOC").isNotNull()).select("NOC", "Season", "Year").distinct()
    order = Window.partitionBy("NOC", "Season").orderBy("Year")
    runs = wins.join(games, ["Season", "Year"]).withColumn(
        "__run", F.col("__no") - F.row_number().over(order)
    ).groupBy("NOC", "Season", "__run").agg(
        F.count(F.lit(1)).alias("games"), F.min("Year").alias("first_year"), F.max("Year").alias("last_year"))
    best = F.min(F.struct(-F.col("games"), "first_year", "Season", "games", "last_year")).alias("b")
    return runs.groupBy("NOC").agg(best).select("NOC", "b.Season", "b.games", "b.first_year", "b.last_year")


def body_profile_by_event(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Body measures of the lines that the cleaning keeps, per (Sport, Season, Event, Sex).

    Statistics cover the ``measured`` lines, whose height and weight are both
    finite and above 0; a group without any keeps its row with null statistics.
    Quartiles are exact, interpolated between neighbours.
    """
    rows = lines.join(entries.select("line_no"), "line_no", "left_semi")
    usable = F.lit(True)
    for c in ("Height", "Weight"):
        usable &= F.coalesce((F.col(c) > 0) & (F.col(c) < float("inf")) & ~F.isnan(c), F.lit(False))
    values = {"height": F.col("Height"), "weight": F.col("Weight"), "bmi": F.col("Weight") / F.pow(F.col("Height") / 100, 2)}
    stats = []
    for name, value in values.items():
        v = F.when(usable, value)
        stats.append(F.avg(v).alias(f"{name}_mean"))
        stats += [F.percentile(v, p).alias(f"{name}_{q}") for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return rows.groupBy("Sport", "Season", "Event", "Sex").agg(F.count_if(usable).alias("measured"), *stats)


def athletes_by_code_year(entries: DataFrame) -> DataFrame:
    """Summaries of the people entered per (NOC, region, Year), from which any pool of them can be counted."""
    return summarise_members(entries.where("region is not null"), ["NOC", "region", "Year"], "ID")


def athletes_to_date_by_region(summaries: DataFrame) -> DataFrame:
    """Different people that each country sent in a Games year, up to it, and for the first time; its codes pooled."""
    counts = count_members_to_date(summaries, ["region"], "Year")
    return counts.select(
        "region", "Year", F.col("n_members").alias("athletes"), F.col("n_to_date").alias("athletes_to_date"),
        F.col("n_new").alias("newcomers"),
    )


def body_mass_by_sport(lines: DataFrame) -> DataFrame:
    """Per sport, how many landed lines have height and weight, and the exact median of their body-mass index."""
    index = F.col("Weight") / F.pow(F.col("Height") / 100, 2)
    rows = lines.where("Height > 0 and Weight > 0").select("Sport", index.alias("bmi"))
    counts = rows.groupBy("Sport").agg(F.count("*").alias("measured"))
    return counts.join(group_medians(rows, ["Sport"], "bmi"), "Sport").select("Sport", "measured", F.col("median").alias("bmi_median"))


def event_depth(entries: DataFrame) -> DataFrame:
    """Per event and Games: codes that entered, medals, codes that won some, and how few of them hold the medals.

    The concentration adds up the squares of the codes' shares: 1 where one
    code won everything, null without medals. Host cities of one Games are pooled.
    """
    games = ["Sport", "Event", "Season", "Year"]
    won = entries.where("NOC is not null").groupBy(*games, "NOC").agg(F.sum(is_medal()).cast("bigint").alias("won"))
    depth = won.groupBy(*games).agg(
        F.count("*").alias("codes"), F.sum("won").alias("medals"), F.count_if(F.col("won") > 0).alias("medal_codes"),
        F.sum(F.col("won").cast("double") * F.col("won")).alias("squares"),
    )
    share = safe_ratio("squares", F.col("medals").cast("double") * F.col("medals"))
    return depth.withColumn("concentration", share).drop("squares")


def medal_at_debut(entries: DataFrame) -> DataFrame:
    """Per sport and sex: athletes who win a medal at their first Games, and Games before a first medal.

    An athlete's Games are the distinct years of all their rows in the sport;
    one listed with two sexes counts in both groups.
    """
    # the years of a person's career and its sexes are few
    people = entries.groupBy("Sport", "ID").agg(
        F.collect_set(F.struct("Sex")).alias("sexes"), F.collect_set("Year").alias("years"),
        F.min(F.when(is_medal() == 1, F.col("Year"))).alias("first_medal"),
    )
    before = F.size(F.filter("years", lambda y: y < F.col("first_medal")))
    careers = people.select("Sport", F.inline("sexes"), F.when(F.col("first_medal").isNotNull(), before).alias("before"))
    groups = careers.groupBy("Sport", "Sex").agg(
        F.count("*").alias("athletes"), F.count_if(F.col("before") == 0).alias("debut_medalists"),
        F.count("before").alias("medalists"), F.avg("before").alias("games_before_medal"),
    )
    return groups.select(
        "Sport", "Sex", "athletes", "debut_medalists", safe_ratio("debut_medalists", "athletes").alias("debut_share"),
        "medalists", "games_before_medal",
    )
