import math
import random

import pytest

from beatline.operators import JOIN_STRATEGIES, hinted
from beatline.plans.stations import nearest_station, station_distance_report, with_nearest_station
from beatline.sources.layouts import EXPORT_SCHEMA


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(a, 1.0)))


def stations_df(spark, rows):
    return spark.createDataFrame([(x, y, str(i), d, "addr", a) for i, (x, y, d, a) in enumerate(rows)],
                                 "x double, y double, fid string, division string, location string, area int")


def incidents_df(spark, rows):
    full = []
    for dr, lat, lon, area, weapon in rows:
        r = dict.fromkeys(EXPORT_SCHEMA.names)
        r.update(dr_no=dr, lat=lat, lon=lon, area=area, weapon_used_cd=weapon, date_occ="01/01/2015 12:00:00 AM")
        full.append(tuple(r[n] for n in EXPORT_SCHEMA.names))
    return spark.createDataFrame(full, EXPORT_SCHEMA)


def test_equally_near_stations_both_kept(spark):
    st = stations_df(spark, [(-118.0, 34.0, "A", 1), (-118.0, 34.0, "B", 2), (-117.0, 33.0, "C", 3)])
    inc = incidents_df(spark, [("1", 34.1, -118.1, 1, None)])
    got = sorted(r.division for r in nearest_station(inc, st).collect())
    assert got == ["A", "B"]


def test_keyed_keeps_only_the_closest_row_of_a_report_number(spark):
    st = stations_df(spark, [(-118.0, 34.0, "A", 1)])
    inc = incidents_df(spark, [("1", 34.01, -118.0, 1, None), ("1", 34.5, -118.0, 1, None)])
    assert len(nearest_station(inc, st, per_key=True).collect()) == 1
    assert len(nearest_station(inc, st, per_key=False).collect()) == 2


def test_matches_brute_force_on_random_points(spark):
    rnd = random.Random(7)
    sites = [(-118.6 + rnd.random() * 0.5, 33.7 + rnd.random() * 0.6, f"S{i}", i + 1) for i in range(12)]
    pts = [(str(rnd.randrange(40)), round(33.7 + rnd.random() * 0.6, 4), round(-118.6 + rnd.random() * 0.5, 4), 1, None)
           for _ in range(300)]
    got = sorted((r.incident_id, r.division, round(r.distance_km, 9))
                 for r in nearest_station(incidents_df(spark, pts), stations_df(spark, sites)).collect())
    best = {}
    for dr, lat, lon, _, _ in pts:
        d = min(hav(lat, lon, y, x) for x, y, _, _ in sites)
        best[dr] = min(best.get(dr, d), d)
    expected = sorted((dr, div, round(hav(lat, lon, y, x), 9))
                      for dr, lat, lon, _, _ in pts for x, y, div, _ in sites
                      if abs(hav(lat, lon, y, x) - best[dr]) < 1e-12)
    assert got == expected


def test_nearest_never_farther_than_assigned(spark, data_root):
    from beatline.plans._inputs import all_incidents, table
    base = f"{data_root}/sf0.001"
    inc, st = all_incidents(spark, base), table(spark, base, "stations")
    a = {r.year: r.avg_distance_km for r in station_distance_report(inc, st, "assigned", "year").collect()}
    n = {r.year: r.avg_distance_km for r in station_distance_report(inc, st, "nearest", "year").collect()}
    for y in a:
        assert n[y] <= a[y] + 1e-9


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_every_strategy_gives_the_same_rows(spark, data_root, strategy):
    from beatline.plans._inputs import all_incidents, table
    base = f"{data_root}/sf0.001"
    inc, st = all_incidents(spark, base), table(spark, base, "stations")
    for site in ("assigned", "nearest"):
        for by in ("year", "division"):
            plain = sorted(map(tuple, station_distance_report(inc, st, site, by).collect()), key=str)
            hinted_rows = sorted(map(tuple, station_distance_report(inc, st, site, by, strategy=strategy).collect()), key=str)
            assert plain == hinted_rows


def test_unknown_strategy_rejected(spark):
    with pytest.raises(ValueError):
        hinted(spark.range(1), "bogus")


def test_hints_pick_their_join(spark, data_root):
    from beatline.plans._inputs import older_incidents, table
    from beatline.plans.income import descent_high_income
    from beatline.plans.strategies import physical_plan
    base = f"{data_root}/sf0.001"
    args = (older_incidents(spark, base), table(spark, base, "geocodes"), table(spark, base, "incomes"))
    expected = {"broadcast": "BroadcastHashJoin", "merge": "SortMergeJoin", "shuffle_hash": "ShuffledHashJoin",
                "shuffle_replicate_nl": "CartesianProduct"}
    for strategy, node in expected.items():
        assert node in physical_plan(descent_high_income(*args, strategy=strategy))


def test_no_python_evaluation_in_plans(spark, data_root):
    from beatline.plans._inputs import all_incidents, table
    from beatline.plans.strategies import physical_plan
    base = f"{data_root}/sf0.001"
    plan = physical_plan(with_nearest_station(all_incidents(spark, base), table(spark, base, "stations")))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_descent_reports_agree_across_strategies(spark, data_root):
    from beatline.plans._inputs import older_incidents, table
    from beatline.plans.strategies import descent_by_strategy
    base = f"{data_root}/sf0.01"
    rows = descent_by_strategy(older_incidents(spark, base), table(spark, base, "geocodes"),
                               table(spark, base, "incomes")).collect()
    per = {}
    for r in rows:
        per.setdefault(r.strategy, set()).add((r.tier, r.descent, r.incident_count))
    assert len(per) == 4 and len({frozenset(v) for v in per.values()}) == 1


def test_lines_report_equals_report_over_parsed_lines(spark, data_root):
    from beatline.plans.dayparts import day_parts, day_parts_from_lines
    from beatline.plans.ingest import parse_incident_lines
    lines = spark.read.parquet(f"{data_root}/sf0.01/incident_lines.parquet")
    parsed = parse_incident_lines(lines)
    assert sorted(map(tuple, day_parts_from_lines(lines).collect())) == sorted(map(tuple, day_parts(parsed).collect()))


def test_strategy_profiles_record_plan_rows_and_time(spark, data_root):
    from beatline.plans.strategies import descent_strategy_profile_job, distance_strategy_profile_job
    base = f"{data_root}/sf0.001"
    expected_node = {"broadcast": "BroadcastHashJoin", "merge": "SortMergeJoin",
                     "shuffle_hash": "ShuffledHashJoin", "shuffle_replicate_nl": "CartesianProduct"}
    for job in (descent_strategy_profile_job, distance_strategy_profile_job):
        rows = {r.strategy: r for r in job(spark, base).collect()}
        assert set(rows) == set(expected_node)
        assert len({r.result_rows for r in rows.values()}) == 1
        for strategy, r in rows.items():
            assert r.wall_seconds > 0 and expected_node[strategy] in r.plan


def test_nested_loops_over_keys_compare_blocks(spark):
    from beatline.operators import hinted_join
    from beatline.plans.strategies import physical_plan
    left = spark.createDataFrame([(k % 40 / 10 if k % 7 else None, -1.0 * (k % 3), k) for k in range(300)], "lat double, lon double, n int")
    right = spark.createDataFrame([(k % 50 / 10, -1.0 * (k % 2), str(k)) for k in range(90)], "lat double, lon double, tier string")
    looped = hinted_join(left, right, ["lat", "lon"], "shuffle_replicate_nl")
    plain = hinted_join(left, right, ["lat", "lon"])
    assert looped.columns == plain.columns
    assert sorted(map(tuple, looped.collect())) == sorted(map(tuple, plain.collect())) != []
    plan = physical_plan(looped)
    assert "CartesianProduct" in plan and plan.index("CartesianProduct") < plan.index("collect_list")


def test_income_tier_loops_over_blocks(spark):
    from beatline.plans.income import descent_high_income
    from beatline.plans.strategies import physical_plan
    # made-up victims, lookup and incomes
    victims = spark.createDataFrame([(34.0, -118.0, "W", "05/01/2015 12:00:00 AM"), (34.1, -118.0, "B", "05/01/2015 12:00:00 AM")],
                                    "lat double, lon double, vict_descent string, date_occ string")
    lookup = spark.createDataFrame([(34.0, -118.0, "90001"), (34.0, -118.0, "90001-12")], "lat double, lon double, zip_raw string")
    incomes = spark.createDataFrame([("90001", "Los Angeles", "$10")], "zip string, community string, income_raw string")
    report = descent_high_income(victims, lookup, incomes, strategy="shuffle_replicate_nl")
    assert [r.incident_count for r in report.collect()] == [2]
    assert "collect_list" in physical_plan(report)
