import datetime

import pytest
from pyspark.sql import functions as F

from beatline.functions import (
    age_band, descent_label, haversine_km, is_located, parse_date, parse_int, parse_money, part_of_day,
    weapon_category, zip5,
)


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_is_strict(spark):
    got = one_col(spark, ["12/31/2015 11:59:59 PM", "02/30/2015 12:00:00 AM", "1/2/2015 12:00:00 AM", "x",
                          "03/09/2015", "2015-03-09", "03/09/2015 12:00:00 am", None], parse_date)
    assert got == [datetime.date(2015, 12, 31), None, None, None, None, None, None, None]


def test_parse_int(spark):
    got = one_col(spark, ["0030", "x", "12.5", " 930 ", "-1", "+7", "", "12:30", "99999999999", None], parse_int)
    assert got == [30, None, None, 930, -1, 7, None, None, None, None]


def test_parse_money_drops_first_character(spark):
    got = one_col(spark, ["$41,250", "$1,234,567", "41250", "n/a", " $1,000", None], parse_money)
    assert got == [41250, 1234567, 1250, None, None, None]


def test_zip5(spark):
    assert one_col(spark, ["90012-1234", "90012;90013", "900", None], zip5) == ["90012", "90012", "900", None]


def test_part_of_day_bands(spark):
    got = one_col(spark, [459, 500, 1159, 1200, 1659, 1700, 2059, 2100, -1, 2400, 1175, None], part_of_day, "v int")
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night",
                   "Night", "Night", "Morning", None]


def test_descent_label_unknown_is_null(spark):
    got = one_col(spark, ["H", "X", "", None, "-", "Z"], descent_label)
    assert got == ["Hispanic/Latin/Mexican", None, None, None, None, "Asian Indian"]


def test_weapon_category_and_age_band(spark):
    assert one_col(spark, ["102", "200", "3", "400", "500", "9", None], weapon_category) == [
        "firearm", "blade", "blunt", "bodily_force", "other", "unknown", "none"]
    assert one_col(spark, [0, 1, 17, 18, 64, 65, None], age_band, "v int") == [
        None, "1-17", "1-17", "18-24", "55-64", "65+", None]


def test_haversine_known_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0),
                                (None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(111.195, abs=1e-3)
    assert got[2] == pytest.approx(20015.087, abs=1e-3)
    assert got[3] is None


def test_haversine_is_symmetric(spark):
    df = spark.createDataFrame([(34.05, -118.24, 33.9, -118.5), (-10.0, 170.0, 12.0, -175.0)], "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    for r in rows:
        assert r.x == pytest.approx(r.y, rel=1e-12)
        assert r.x <= 20015.0868


def test_is_located(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, -118.0), (34.0, 0.0), (None, -118.0), (34.0, -118.0)],
                               "lat double, lon double")
    assert [r[0] for r in df.select(is_located()).collect()] == [False, False, False, False, True]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_do_not_depend_on_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert one_col(spark, ["02/30/2015 12:00:00 AM", "12/31/2015 11:59:59 PM", "x"], parse_date) == [
            None, datetime.date(2015, 12, 31), None]
        assert one_col(spark, ["12.5", "99999999999", " 7 ", "abc"], parse_int) == [None, None, 7, None]
        assert one_col(spark, ["$41,250", "n/a", "$9,999,999,999"], parse_money) == [41250, None, None]
        assert one_col(spark, ["Q", "H"], descent_label) == [None, "Hispanic/Latin/Mexican"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_dates_end_where_the_text_ends(spark):
    texts = ["12/31/2015 11:59:59 PM", "12/31/2015 11:59:59 PM\n", "12/31/2015 11:59:59 PM "]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t")).collect()
    assert [r[0] is not None for r in found] == [True, False, False]
