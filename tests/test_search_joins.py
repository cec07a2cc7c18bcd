"""Joins by similarity and by distance, against brute force on rows made up here."""

import datetime
import math
import random

import pytest

from beatline.operators.nearest_points import nearest_value
from beatline.operators.similarity import join_similar_sets, most_similar_sets
from beatline.plans import cases, patrol
from beatline.plans.enrich import recover_missing_coordinates
from beatline.plans.strategies import physical_plan
from beatline.sources.layouts import EXPORT_SCHEMA
from beatline.sources.readers import read_csv_header, read_export_csv, read_exports_by_header


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_similar_sets_match_brute_force(spark, least):
    rng = random.Random(8)
    # a third of all rows is in one group, and some items are in nearly every set
    rows = [(rng.choice(["a", "a", "b", "c", None]), rng.sample(["x", "y", *map(str, range(12))], rng.randrange(0, 9)) + ["all"] * (k % 2))
            for k in range(700)]
    left, right = rows[:350], rows[300:]
    kind = "grp string, items array<string>"
    found = join_similar_sets(spark.createDataFrame(left, kind), spark.createDataFrame(right, kind), "grp", "items", least).collect()
    expected = {(g, tuple(sorted(a)), tuple(sorted(b))): len({*a} & {*b}) / len({*a} | {*b})
                for g, a in left for h, b in right if g is not None and g == h and a and b}
    expected = {k: v for k, v in expected.items() if v >= least}
    assert len(found) == len(expected) > 20
    assert {(r.grp, tuple(r.left_items), tuple(r.right_items)): r.similarity for r in found} == expected


def test_most_similar_sets_match_brute_force(spark):
    rng = random.Random(10)
    # sizes lie on both sides of the limit for short sets
    rows = [(rng.choice(["a", "b", None]), sorted(rng.sample(["x", "y", *map(str, range(10))], rng.randrange(0, 11))), f"{k:03}")
            for k in range(900)]
    left, right = rows[:450], rows[400:]
    kind = "grp string, items array<string>, name string"
    found = most_similar_sets(spark.createDataFrame(left, kind), spark.createDataFrame(right, kind), "grp", "items", "name", 0.6)
    expected = {}
    for g, a, _ in left:
        near = [(-len({*a} & {*b}) / len({*a} | {*b}), name) for h, b, name in right if g is not None and g == h and a and b]
        if near and min(near)[0] <= -0.6:
            expected[g, tuple(a)] = min(near)
    found = found.collect()
    assert len(found) == len(expected) > 100 and {len(r["items"]) for r in found} >= {1, 6, 7, 10}
    assert {(r.grp, tuple(r["items"])): (-r.similarity, r.name) for r in found} == expected


def test_cases_with_common_codes_are_not_compared_pair_by_pair(spark):
    n = 30_000  # all open cases are similar to all solved ones: 900 million pairs
    cases_of = lambda status, first: spark.range(first, first + n).selectExpr(
        "cast(id as string) as dr_no", "'510' as crm_cd", "concat('0344 0416 1822 x', id) as mocodes", f"'{status}' as status")
    found = cases.link_open_cases_by_mo(cases_of("IC", 100_000).union(cases_of("AA", 200_000)))
    assert [tuple(r) for r in found.groupBy("match_id", "similarity").count().collect()] == [("200000", 0.6, n)]


def km(a, b):
    (p, x), (q, y) = (tuple(map(math.radians, c)) for c in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_points_match_brute_force(spark):
    rng = random.Random(9)
    town = lambda n: [(round(rng.gauss(34, 0.05), 4), round(rng.gauss(-118.3, 0.05), 4)) for _ in range(n)]
    world = lambda n: [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n)]
    points = [(*c, str(k % 97)) for k, c in enumerate(town(900) + world(40))] + [(10.0, 179.99, "date line"), (89.9, 0.0, "pole")]
    points += [(*points[0][:2], "00")] * 3
    places = {*town(150), *world(80), (10.0, -179.99), (89.8, 179.0), (0.0005, 0.0005), points[5][:2], (-90.0, 1.0), (90.0, -180.0)}
    found = nearest_value(spark.createDataFrame([(*p, 1) for p in places], "lat double, lon double, n long"),
                          spark.createDataFrame(points, "lat double, lon double, value string"), "value").collect()
    assert {(r.lat, r.lon) for r in found} == places and len(found) == len(places)
    for r in found:
        near = [(km((r.lat, r.lon), (a, b)), v) for a, b, v in points]
        least = min(near)[0]
        assert r.distance_km == pytest.approx(least, abs=1e-6)
        assert r.value == min(v for d, v in near if d < least + 1e-6)
    assert nearest_value(spark.createDataFrame([(1.0, 1.0)], "lat double, lon double"),
                         spark.createDataFrame([], "lat double, lon double, value string"), "value").count() == 0


def incidents(spark, days):
    """Made-up incidents of one area and crime on the given days."""
    empty = dict.fromkeys(EXPORT_SCHEMA.names)
    rows = [empty | {"dr_no": str(k), "area": 1, "crm_cd": "110", "date_occ": f"{d} 12:00:00 AM"} for k, d in enumerate(days)]
    return spark.createDataFrame([tuple(r.values()) for r in rows], EXPORT_SCHEMA)


def test_periods_end_on_a_leap_day(spark):
    days = ["02/29/2020", "02/02/2020", "02/01/2020", "01/05/2020", "01/04/2020", "02/28/2019", "03/01/2019", "01/01/2019", "12/31/2018"]
    row = patrol.compstat_report(incidents(spark, days)).first()
    assert tuple(row) == (1, "110", 2, 2, 0.0, 5, 2, 1.5)


def test_columns_are_found_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("dr_no,area,lat\n1,5,34.5\n\"2,\"\"x\",,\n")
    (tmp_path / "b.csv").write_text("More,LAT,DR_NO\nm,1.25, 3 \n")
    rows = read_exports_by_header(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    assert rows.schema == EXPORT_SCHEMA
    assert [tuple(r) for r in rows.select("dr_no", "area", "lat", "status").collect()] == [
        ("1", 5, 34.5, None), ('2,"x', None, None, None), (" 3 ", None, 1.25, None)]
    with pytest.raises(Exception, match="header"):
        read_csv_header(spark, str(tmp_path)).collect()


def test_large_csv_files_are_split(spark, tmp_path):
    line = ",".join(["1"] * len(EXPORT_SCHEMA))
    (tmp_path / "a.csv").write_text("\n".join([",".join(EXPORT_SCHEMA.names), *[line] * 5000]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split, whole = (read_export_csv(spark, str(tmp_path), multi_line=m) for m in (False, True))
        assert split.count() == whole.count() == 5000
        assert split.rdd.getNumPartitions() > 1 == whole.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_incidents_without_coordinates_are_joined(spark):
    empty = dict.fromkeys(EXPORT_SCHEMA.names)
    # made-up incidents
    rows = [("1", " 1 A  ST", 34.0, -118.0), ("2", "1 a st", 34.0, -118.0), ("3", "1 A ST", 33.0, -118.0), ("4", "1 A ST ", 0.0, 0.0),
            ("5", "1 A ST", None, None), ("6", "2 B ST", 0.0, -118.0), ("7", "  ", 35.0, -118.0), ("8", " ", 0.0, 0.0)]
    rows = [empty | dict(zip(("dr_no", "location", "lat", "lon"), r, strict=True)) for r in rows]
    found = recover_missing_coordinates(spark.createDataFrame([tuple(r.values()) for r in rows], EXPORT_SCHEMA))
    assert {r.dr_no: (r.lat, r.lon, r.coordinates_from) for r in found.collect()} == {
        "1": (34.0, -118.0, "record"), "2": (34.0, -118.0, "record"), "3": (33.0, -118.0, "record"), "4": (34.0, -118.0, "address"),
        "5": (34.0, -118.0, "address"), "6": (None, None, None), "7": (35.0, -118.0, "record"), "8": (None, None, None)}
    plan = physical_plan(found)
    assert plan.index("Union") < plan.index("Join")
