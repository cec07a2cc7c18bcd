"""Column-level building blocks; every function returns a native Spark expression."""

from beatline.functions.geo import haversine_km, is_located
from beatline.functions.labels import (
    DESCENT_LABELS,
    age_band,
    at_premise,
    descent_label,
    is_firearm,
    is_known_descent,
    part_of_day,
    weapon_category,
)
from beatline.functions.parsing import (
    in_year,
    parse_date,
    parse_int,
    parse_money,
    zip5,
)

__all__ = [
    "DESCENT_LABELS",
    "age_band",
    "at_premise",
    "descent_label",
    "haversine_km",
    "in_year",
    "is_firearm",
    "is_known_descent",
    "is_located",
    "parse_date",
    "parse_int",
    "parse_money",
    "part_of_day",
    "weapon_category",
    "zip5",
]
