"""Replacement of personal data and secrets by keyed surrogates, with DataFrame functions only.

A surrogate keeps the kind and format of what it replaces: digits stay digits,
letters keep their case, an address stays an address, and a name after a title
gets one of the same gender and script. It derives from a secret key and the
value, so one value has the same surrogate in every document. Of a name only
the family name counts, so that all forms in which a person is addressed keep
together. All values found are then checked against each other: a surrogate
that two values would share, or that is itself a value in the corpus, is drawn
again, and longer after a few draws, so that every value gets its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import materialize

EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
#: With all eight groups, or with two colons for those left out.
LONG_ADDRESS = r"(?=[0-9a-fA-F]{1,4}:)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:])"
ACCOUNT = r"(?=[A-Z]{2}\d\d)[A-Z]{2}\d\d(?:(?: [0-9A-Z]{4}){3,7}(?: [0-9A-Z]{1,3})?|[0-9A-Z]{11,30})(?![\p{L}\p{N}])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: With a country code: 8 to 15 digits in any grouping.
ABROAD = r"\+(?:\d[ ./-]?(?:\(\d{1,5}\)[ ./-]?)?){7,14}\d(?!\d)"
#: Amounts and table columns have groups of three too, so such a number needs one of these words shortly before it.
CALL = r"(?iu:phone|call|dial|mobile|cell|tel[eé]f|tel\b|ll[aá]m|m[oó]vil|rufen|ruf\b|anruf|handy|appel|portable|звон|телефон)"
#: Without one, as written in France, Germany, Spain and Russia.
NATIONAL = (
    r"(?:0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})"
    r"|(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))(?:\d{5,8}|\d{2,4}(?:[ -]\d{2,4}){1,3})"
    r"|(?=[6-9]\d\d \d\d)" rf"(?<={CALL}[^\d\n]{{0,20}})" r"[6-9]\d\d(?:(?: \d{3}){2}|(?: \d\d){3})"
    r"|8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]\d\d[ -]\d\d)(?!\d)"
)
CARD = r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"
#: What a surrogate keeps of a bank account, and of a phone number; of one without gaps only the first digit.
COUNTRY = r"^(\+(?:\d{1,3}(?!\d)|\d)|[A-Z]{2}(?=\d\d ?[0-9A-Z]{4} ?[0-9A-Z]{4}))"
SOCIAL = r"\d{3}-\d{2}-\d{4}(?![\d-])"
MIXED = r"(?=[A-Za-z_-]*+\d)(?=[0-9a-z_-]*+[A-Z])(?=[0-9A-Z_-]*+[a-z])[0-9A-Za-z_-]{32,}+"
SECRET = rf"(?:{MIXED}|" r"[0-9a-f]{32,}+|[0-9A-F]{32,}+|AKIA[0-9A-Z]{16}|(?:sk|ghp|xox[bp])[_-][0-9A-Za-z_-]{16,}+)(?![\p{L}\p{N}])"
#: The value given to a name such as password: all of it in quotes, else a word with a digit.
HOLDER = "password|passwd|pwd|passwort|kennwort|contraseña|clave|mot de passe|пароль|token|secret|api[_ -]?key|access[_ -]?key"
ASSIGNED = (
    r"(?<=[=:][ \"']{0,2})(?:"
    rf"(?<=(?iu:{HOLDER})[\"']?+ ?[=:] ?\")(?=(?:[^\"\n\p{{L}}\p{{N}}]*[\p{{L}}\p{{N}}]){{6}})[^\"\n]++(?=\")"
    rf"|(?<=(?iu:{HOLDER})[\"']?+ ?[=:] ?')(?=(?:[^'\n\p{{L}}\p{{N}}]*[\p{{L}}\p{{N}}]){{6}})[^'\n]++(?=')"
    rf"|(?<=(?iu:{HOLDER})[\"']?+ ?[=:] ?)(?=[^\s\d\"',;]*+\d)(?=(?:[^\s\"',;\p{{L}}\p{{N}}]*[\p{{L}}\p{{N}}]){{6}})[^\s\"',;]++)"
)
MEN = "Mr|Herr|Monsieur|Señor|Господин"
WOMEN = "Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Señora|Señorita|Госпожа"
ANYONE = "Dr|Prof|Доктор"
NAME = rf"(?=[MHSFDPГД])(?:{MEN}|{WOMEN}|{ANYONE})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?(?!\p{{L}})"
FAMILY = r"\p{Lu}\p{Ll}+"
#: All kinds in one pattern; none starts inside a word or number.
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?:{ASSIGNED}|{EMAIL}|(?=[\d+(])(?:{ADDRESS}|{PHONE}|{CARD}|{SOCIAL}|{ABROAD}|{NATIONAL})|{LONG_ADDRESS}|{ACCOUNT}|{SECRET}|{NAME})"

#: Given names by gender and script, and family names by script.
GIVEN = {
    ("man", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Karl Leon Marco Noel Oscar Paul Simon".split(),
    ("woman", "latin"): "Alma Bella Clara Diana Elena Flora Greta Helen Irene Julia Laura Marta Nora Olga Rosa Vera".split(),
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий".split(),
    ("woman", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Клара Лидия Мария Нина Ольга Раиса София Юлия".split(),
}
SYLLABLES = {
    "latin": "bar cor del fen gar hol kas lin mor nel pol ras sel tor ven wes".split(),
    "cyrillic": "бар вол гор дем жук зор кор лис мор нов пол рос сав тар фед чер".split(),
}
LATIN = "abcdefghijklmnopqrstuvwxyz"
CYRILLIC = "абвгдежзиклмнопрстуфхцчшщэюя"
#: Draws that keep a value's exact format.
FORMAT_DRAWS = 5


def _pick(seed: Column, place: Column | int, choices: list[str]) -> Column:
    at = F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(len(choices)))
    return F.element_at(F.array(*map(F.lit, choices)), (at + 1).cast("int"))


def _letters(value: Column, seed: Column, digits: str = "0123456789", latin: str = LATIN) -> Column:
    """Every digit and letter replaced by one of its own kind, all else kept."""

    def one(c: Column, at: Column) -> Column:
        pick = lambda choices: _pick(seed, at, list(choices))
        return (
            F.when(c.rlike("[0-9]"), pick(digits))
            .when(c.rlike("[a-z]"), pick(latin))
            .when(c.rlike("[A-Z]"), pick(latin.upper()))
            .when(c.rlike(r"\p{IsCyrillic}"), F.when(c == F.upper(c), F.upper(pick(CYRILLIC))).otherwise(pick(CYRILLIC)))
            .when(c.rlike(r"\p{Lu}"), pick(latin.upper()))
            .when(c.rlike(r"\p{L}"), pick(latin))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _script(value: Column) -> Column:
    return F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")


def _family(value: Column, seed: Column, attempt: Column) -> Column:
    """A family name in the script of ``value``, longer with every attempt."""
    name = lambda kind: F.array_join(F.transform(F.sequence(F.lit(1), attempt + 3), lambda k: _pick(seed, k, SYLLABLES[kind])), "")
    return F.initcap(F.when(_script(value) == "latin", name("latin")).otherwise(name("cyrillic")))


def is_name(value: Column) -> Column:
    return value.rlike(f"^(?:{NAME})$")


def addressed(value: Column, family: Column, key: str) -> Column:
    """A titled name with another family name: the title kept, and a given name of its gender where there was one."""
    words = F.split(value, " ")
    seed = F.sha2(F.concat_ws("\n", F.lit(key), F.lower(words[1]), F.lit(key)), 256)
    script = _script(value)

    def given(kind: str) -> Column:
        man, woman = GIVEN["man", kind], GIVEN["woman", kind]
        return (
            F.when(value.rlike(rf"^(?:{MEN})\b"), _pick(seed, 0, man))
            .when(value.rlike(rf"^(?:{WOMEN})\b"), _pick(seed, 0, woman))
            .otherwise(_pick(seed, 0, man + woman))
        )

    first = F.when(script == "latin", given("latin")).otherwise(given("cyrillic"))
    return F.concat_ws(" ", words[0], F.when(F.size(words) > 2, first), family)


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The surrogate of one detected value, or of a family name; letter case does not change what it derives from."""
    seed = F.sha2(F.concat_ws("\n", F.lit(key), F.lower(value), attempt, F.lit(key)), 256)
    domain = F.regexp_extract(value, r"(\.[^.]+)$", 1)
    country = F.regexp_extract(value, COUNTRY, 1)
    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda k: F.pmod(F.xxhash64(seed, k), F.lit(223)) + 1)
    # a format may have fewer texts than there are values, so later draws get more characters
    more = F.substring(seed, F.lit(1), F.greatest(attempt - FORMAT_DRAWS, F.lit(0)))
    return (
        F.when(value.rlike(f"^{EMAIL}$"), F.concat(more, _letters(F.regexp_replace(value, r"\.[^.]+$", ""), seed), domain))
        .when(value.rlike(rf"^{ADDRESS}$"), F.concat(F.array_join(octets.cast("array<string>"), "."), more))
        .when(value.rlike(f"^(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}}|{LONG_ADDRESS})$"), F.concat(_letters(value, seed, latin="abcdef"), more))
        .when(value.rlike(f"^{FAMILY}$"), _family(value, seed, attempt))
        .otherwise(F.concat(country, _letters(F.regexp_replace(value, COUNTRY, ""), seed), more))
    )


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for every distinct value, no two alike and none a value itself, letter case aside."""
    drawn = materialize(
        values.distinct().withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate(F.col("value"), key, F.col("attempt"))),
        "surrogates",
    )
    same = F.lower("surrogate").alias("same")
    own = drawn.select(F.lower("value").alias("same")).distinct().withColumn("real", F.lit(True))
    while True:
        holders = drawn.groupBy(same).agg(F.min(F.lower("value")).alias("holder"), F.max(F.lower("value")).alias("last"))
        clashes = holders.join(own, "same", "left").where("holder < last or real")
        if clashes.isEmpty():
            return drawn.select("value", "surrogate")
        again = F.coalesce(F.col("real") | (F.lower("value") != F.col("holder")), F.lit(False))
        attempt = F.col("attempt") + again.cast("int")
        drawn = materialize(
            drawn.withColumn("same", F.lower("surrogate"))
            .join(clashes, "same", "left")
            .select("value", attempt.alias("attempt"), F.when(again, surrogate(F.col("value"), key, attempt)).otherwise(F.col("surrogate")).alias("surrogate")),
            "surrogates",
        )


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the text with surrogates, and n_replaced.

    Finds e-mail and IP addresses, phone, card, bank account and social security
    numbers, access keys, values given to names such as password, and names that
    follow a title. Everything else in a text stays as it is; null texts stay null with n_replaced 0. Null and repeated ids
    pass through. Other columns are dropped.
    """
    found = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(ENTITY), 0)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), found.alias("_found"))
    clean = rows.where(F.size("_found") == 0).select(
        F.col("_id").alias(id_col), F.col("_text").alias(text_col), F.lit(0).alias("n_replaced")
    )
    marked = materialize(
        rows.where(F.size("_found") > 0).withColumn("_row", F.xxhash64("_id", "_text")), "marked"
    )
    values = marked.select("_row", F.explode(F.array_distinct("_found")).alias("value"))
    family = F.initcap(F.element_at(F.split("value", " "), -1))
    parts = values.distinct().withColumn("whole", F.col("value")).withColumn("value", F.when(is_name(F.col("value")), family).otherwise(F.col("value")))
    table = distinct_surrogates(parts.select("value"), key)
    new = F.when(is_name(F.col("whole")), addressed(F.col("whole"), F.col("surrogate"), key)).otherwise(F.col("surrogate"))
    maps = (
        parts.join(table, "value")
        .groupBy("_row")
        .agg(F.map_from_entries(F.collect_list(F.struct("whole", new))).alias("_new"))
    )
    between = F.split("_text", ENTITY, -1)
    new = F.transform("_found", lambda v: F.col("_new")[v])
    text = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = marked.join(maps, "_row").select(
        F.col("_id").alias(id_col), text.alias(text_col), F.size("_found").alias("n_replaced")
    )
    return clean.union(replaced)
