"""Code dictionaries and bucketings used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatline.functions._col import as_col

# Victim descent codes of the incident exports and their labels.
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "Z": "Asian Indian",
}

# Parts of the day as half-open [start, end) ranges of HHMM integers;
# anything else (including negative values and 2400+) is Night.
DAY_PARTS = (("Morning", 500, 1200), ("Afternoon", 1200, 1700), ("Evening", 1700, 2100))
DEFAULT_DAY_PART = "Night"

# Broad weapon categories by the first character of the weapon code.
WEAPON_CATEGORIES = {"1": "firearm", "2": "blade", "3": "blunt", "4": "bodily_force", "5": "other"}

# Victim age bands, inclusive bounds; the last band is open-ended.
AGE_BANDS = (("1-17", 1, 17), ("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55-64", 55, 64))
OLDEST_AGE_BAND = "65+"

UNKNOWN_DESCENT_CODES = ("", "X")


def descent_label(c, labels: dict[str, str] = DESCENT_LABELS) -> Column:
    """Label of a descent code; codes outside the dictionary give NULL."""
    pairs = [F.lit(x) for kv in labels.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), as_col(c))


def is_known_descent(c) -> Column:
    """Descent code present and not one of the 'unknown' markers (empty, X)."""
    c = as_col(c)
    return c.isNotNull() & ~c.isin(*UNKNOWN_DESCENT_CODES)


def part_of_day(t) -> Column:
    """HHMM integer to Morning/Afternoon/Evening/Night; NULL stays NULL."""
    t = as_col(t)
    expr = F.when(t.isNull(), F.lit(None).cast("string"))
    for name, lo, hi in DAY_PARTS:
        expr = expr.when((t >= lo) & (t < hi), F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_DAY_PART))


def at_premise(premise, value: str = "STREET") -> Column:
    """Exact, case- and space-sensitive premise match."""
    return as_col(premise) == value


def is_firearm(weapon_code, prefix: str = "1") -> Column:
    """Firearm test on the weapon code text: a text prefix, not a numeric range."""
    return as_col(weapon_code).startswith(prefix)


def weapon_category(weapon_code) -> Column:
    c = as_col(weapon_code)
    first = F.substring(c, 1, 1)
    expr = F.when(c.isNull(), F.lit("none"))
    for k, v in WEAPON_CATEGORIES.items():
        expr = expr.when(first == k, F.lit(v))
    return expr.otherwise(F.lit("unknown"))


def age_band(age) -> Column:
    """Age band of a victim age (integer, >= 1); NULL below 1 or when NULL."""
    a = as_col(age)
    expr = F.when(a.isNull() | (a < 1), F.lit(None).cast("string"))
    for name, lo, hi in AGE_BANDS:
        expr = expr.when((a >= lo) & (a <= hi), F.lit(name))
    return expr.otherwise(F.lit(OLDEST_AGE_BAND))
