import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatline.functions import haversine_km, parse_int
from beatline.plans import calendar, dayparts
from beatline.plans._inputs import all_incidents

coords = st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=200))
def test_distance_symmetric_bounded_and_zero_on_itself(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(haversine_km("a", "b", "c", "d").alias("ab"), haversine_km("c", "d", "a", "b").alias("ba"),
                    haversine_km("a", "b", "a", "b").alias("aa")).collect()
    for r in out:
        assert 0.0 <= r.ab <= math.pi * 6371.0 + 1e-9
        assert math.isclose(r.ab, r.ba, rel_tol=1e-9, abs_tol=1e-9)
        assert r.aa == 0.0


def test_day_parts_sum_to_street_rows_with_a_time(spark, data_root):
    inc = all_incidents(spark, f"{data_root}/sf0.01")
    total = sum(r.incident_count for r in dayparts.day_parts(inc).collect())
    expected = inc.where((F.col("premis_desc") == "STREET") & parse_int("time_occ").isNotNull()).count()
    assert total == expected


def test_repartitioning_changes_no_result(spark, data_root):
    inc = all_incidents(spark, f"{data_root}/sf0.01")
    for report in (calendar.top_months, dayparts.day_parts, calendar.hour_weekday_counts):
        a = sorted(map(tuple, report(inc).collect()), key=str)
        b = sorted(map(tuple, report(inc.repartition(7, "area")).collect()), key=str)
        assert a == b


def _python_int(text):
    import re
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    value = int(text.strip())
    return value if -2**31 <= value < 2**31 else None


def _python_date(text):
    import datetime
    import re
    shape = r"(0[1-9]|1[0-2])/[0-3][0-9]/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)"
    if text is None or not re.fullmatch(shape, text):
        return None
    try:
        return datetime.datetime.strptime(text[:10], "%m/%d/%Y").date()
    except ValueError:
        return None


int_text = st.text(alphabet=" +-0123456789x\t", max_size=12)
date_text = st.builds(
    lambda m, d, y, h, rest: f"{m:02d}/{d:02d}/{y:04d} {h:02d}:{rest}",
    st.integers(0, 13), st.integers(0, 32), st.integers(1900, 2100), st.integers(0, 13),
    st.sampled_from(["00:00 AM", "30:15 PM", "59:59 AM", "60:00 PM", "00:00 am", "00:00"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(int_text, min_size=1, max_size=300))
def test_parse_int_matches_a_python_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_int("v")).collect()]
    assert got == [_python_int(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=300))
def test_parse_date_matches_a_python_reading(spark, values):
    from beatline.functions import parse_date
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert got == [_python_date(v) for v in values]
