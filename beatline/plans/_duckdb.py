"""DuckDB spellings of the library's parsing rules, for reference SQL.

Reference SQL states a report's result independently of Spark; tests run it
in DuckDB over the same tables (registered as views under their table names)
and compare. These fragments are the DuckDB forms of the strict parsers.
"""

from beatline.functions.parsing import EXPORT_DATE_SHAPE

_SHAPE = EXPORT_DATE_SHAPE.removeprefix("^").removesuffix(r"\z")


def date_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '{_SHAPE}') "
            f"THEN try_strptime(substr({c}, 1, 10), '%m/%d/%Y')::DATE END)")


def int_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({c}, ' \t\n\r') AS INTEGER) END)")


def part_sql(t: str) -> str:
    return (f"(CASE WHEN {t} IS NULL THEN NULL WHEN {t} >= 500 AND {t} < 1200 THEN 'Morning' "
            f"WHEN {t} >= 1200 AND {t} < 1700 THEN 'Afternoon' "
            f"WHEN {t} >= 1700 AND {t} < 2100 THEN 'Evening' ELSE 'Night' END)")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


def money_sql(c: str) -> str:
    return int_sql(f"replace(substr({c}, 2), ',', '')")


DESCENT_SQL = ("(CASE vict_descent WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' "
               "WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' "
               "WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native' "
               "WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' "
               "WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian' "
               "WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'Z' THEN 'Asian Indian' END)")

ALL_INCIDENTS = "(SELECT * FROM incidents_2010s UNION ALL SELECT * FROM incidents_2020s)"
LOCATED = "lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0"
