"""Scalar column expressions. Each returns a ``Column`` and stays JVM-side."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..domain import MEDAL_SCORES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize(c: str | Column) -> Column:
    """Upper-case the first character and lower-case the rest.

    Unlike ``initcap`` this treats the text as one word: ``gOLD medal``
    becomes ``Gold medal``.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def membership_flag(c: str | Column, values: Iterable[str]) -> Column:
    """1 when the value is one of ``values``, else 0 (null included)."""
    return F.when(_col(c).isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def map_values(c: str | Column, mapping: Mapping[str, int], default: int) -> Column:
    """Look the value up in ``mapping``; a miss or null gives ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), F.lit(default))


def truncate_int(c: str | Column, strict: bool = False) -> Column:
    """Cast a double to an integer toward zero; null stays null.

    With ``strict`` a null raises an error instead, like an integer cast of a
    column with gaps would.
    """
    c = _col(c)
    if strict:
        c = F.when(c.isNull(), F.raise_error(F.lit("missing value in integer column"))).otherwise(c)
    return c.cast("int")


def parse_int(c: str | Column) -> Column:
    """Parse integer text; under ANSI mode bad text is an error."""
    return _col(c).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; a null or zero divisor gives null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def medal_label(c: str | Column = "Medal") -> Column:
    """The medal label as the fact table compares it: capitalised."""
    return capitalize(c)


def is_medal(c: str | Column = "Medal") -> Column:
    """1 for a Gold, Silver or Bronze label after capitalising, else 0."""
    return membership_flag(medal_label(c), MEDAL_SCORES.keys())


def medal_score(c: str | Column = "Medal") -> Column:
    """Weighted score 3-2-1 of the capitalised label, 0 for anything else."""
    return map_values(medal_label(c), MEDAL_SCORES, 0)
