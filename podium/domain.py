"""Domain constants of the warehouse, kept in one place."""

from __future__ import annotations

# Indicator series fetched from the indicator source, in panel column order:
# series code -> column label of the wide panel.
INDICATOR_LABELS: dict[str, str] = {
    "SP.POP.1564.TO.ZS": "Population_15_64_ans_pct",
    "NY.GDP.MKTP.KD.ZG": "Croissance_PIB_pct",
    "SL.TLF.CACT.FE.ZS": "Taux_Activite_Femmes_pct",
    "SP.POP.TOTL.FE.ZS": "Population_Femmes_pct",
    "SP.URB.TOTL.IN.ZS": "Population_Urbaine_pct",
    "NY.GDP.MKTP.CD": "GDP_USD",
    "SP.POP.TOTL": "Population_Totale",
}

# Panel label -> short name used in the cleaned tables and the star.
CLEAN_NAMES: dict[str, str] = {
    "Population_15_64_ans_pct": "per_Pop15_64",
    "Croissance_PIB_pct": "per_Crois_PIB",
    "Taux_Activite_Femmes_pct": "per_Taux_ActivFemmes",
    "Population_Femmes_pct": "per_pop_femmes",
    "Population_Urbaine_pct": "per_pop_urbaine",
    "GDP_USD": "PIB",
    "Population_Totale": "Population_Totale",
}

INDICATOR_COLUMNS: list[str] = list(CLEAN_NAMES.values())

# How each cleaned indicator's gaps are filled from the same code's series.
# Columns absent here are never filled.
INDICATOR_FILL: dict[str, str] = {
    "PIB": "mean",
    "per_pop_urbaine": "median",
    "Population_Totale": "median",
    "per_Taux_ActivFemmes": "min",
}

# Year range asked of the indicator source (inclusive).
FIRST_YEAR, LAST_YEAR = 1896, 2022

# Committee codes that are not countries: unknown and the refugee team.
EXCLUDED_CODES: list[str] = ["UNK", "ROT"]

# Codes whose country name is forced on enriched entries.
REGION_OVERRIDES: dict[str, str] = {"SGP": "Singapore"}

# Label given to an entry without a medal.
NO_MEDAL = "Aucune"

# Medal dimension rows: (id_medal, type_medal, score_pondere).
MEDALS: list[tuple[int, str, int]] = [
    (1, "Gold", 3),
    (2, "Silver", 2),
    (3, "Bronze", 1),
    (4, "Aucune", 0),
]
MEDAL_SCORES: dict[str, int] = {"Gold": 3, "Silver": 2, "Bronze": 1}

# Entry columns kept after cleaning, in output order.
ENTRY_COLUMNS: list[str] = [
    "ID", "Name", "Sex", "Age", "Team", "NOC", "Year", "Season", "City",
    "Sport", "Event", "Medal", "line_no",
]

# Columns that make two cleaned entry lines the same entry.
ENTRY_DEDUPE_KEY: list[str] = [
    "ID", "Sex", "Name", "Team", "NOC", "Season", "City", "Sport", "Event",
    "Year", "Age", "Medal",
]

# Of these, the ones that tell nearly all entries apart.
ENTRY_TELLING: list[str] = ["ID", "Year", "Event"]

# Age is filled with medians over these groupings, in this order.
AGE_LEVELS: list[list[str]] = [["Sport", "Event", "Year"], ["Sport"]]

# Value domains stated by the entry source.
SEXES = ["M", "F"]
SEASONS = ["Summer", "Winter"]

# KPI output columns in order.
KPI_COLUMNS: list[str] = [
    "total_medals", "weighted_score", "medals_per_urban_share",
    "athletes_per_working_age", "medals_per_gdp_growth",
    "medals_per_working_age", "female_participation", "male_participation",
    "score_per_capita",
]
