"""Column expressions used by the builders; all are native Spark expressions."""

from .expressions import (
    capitalize, membership_flag, map_values, truncate_int, parse_int,
    safe_ratio, medal_label, medal_score, is_medal,
)

__all__ = [
    "capitalize", "membership_flag", "map_values", "truncate_int", "parse_int",
    "safe_ratio", "medal_label", "medal_score", "is_medal",
]
