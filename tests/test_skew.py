"""Results stay exact when one key holds a large share of all rows.

The rows are made up for the test: a third of them sit at one place and share
one report number, the rest are spread out.
"""

import datetime
import math
import random
from collections import defaultdict

from beatline.plans.places import near_repeat_share_by_year
from beatline.plans.stations import nearest_station
from beatline.sources.layouts import EXPORT_SCHEMA

HOT = (34.05, -118.25)


def _rows(n=1500, seed=9):
    rnd = random.Random(seed)
    out = []
    start = datetime.date(2015, 1, 1)
    for i in range(n):
        hot = i % 3 == 0
        lat, lon = HOT if hot else (round(33.8 + rnd.random() * 0.4, 4), round(-118.6 + rnd.random() * 0.4, 4))
        day = start + datetime.timedelta(days=rnd.randrange(700))
        dr = "HOT" if hot and rnd.random() < 0.5 else f"R{i % 900}"
        r = dict.fromkeys(EXPORT_SCHEMA.names)
        r.update(dr_no=dr, lat=lat, lon=lon, area=1 + i % 21, date_occ=day.strftime("%m/%d/%Y 12:00:00 AM"))
        out.append(r)
    return out


def _df(spark, rows):
    return spark.createDataFrame([tuple(r[n] for n in EXPORT_SCHEMA.names) for r in rows], EXPORT_SCHEMA)


def test_near_repeats_with_a_hot_place(spark):
    rows = _rows()
    got = {r.year: (r.event_count, r.near_repeat_count) for r in near_repeat_share_by_year(_df(spark, rows)).collect()}
    events = {(r["dr_no"], r["lat"], r["lon"], datetime.datetime.strptime(r["date_occ"][:10], "%m/%d/%Y").date())
              for r in rows}
    by_place = defaultdict(list)
    for e in events:
        by_place[(e[1], e[2])].append(e)
    expected = defaultdict(lambda: [0, 0])
    for e in events:
        near = any(o[0] != e[0] and 0 <= (e[3] - o[3]).days <= 7 for o in by_place[(e[1], e[2])])
        expected[e[3].year][0] += 1
        expected[e[3].year][1] += near
    assert got == {y: tuple(v) for y, v in expected.items()}


def test_keyed_nearest_with_a_hot_report_number(spark):
    rows = _rows()
    stations = spark.createDataFrame(
        [(-118.3 + 0.05 * k, 33.9 + 0.02 * k, str(k), f"D{k}", "x", k + 1) for k in range(8)],
        "x double, y double, fid string, division string, location string, area int")
    got = sorted((r.incident_id, r.division) for r in nearest_station(_df(spark, rows), stations).collect())

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))

    st = [(r.y, r.x, r.division) for r in stations.collect()]
    best = {}
    for r in rows:
        best[r["dr_no"]] = min(best.get(r["dr_no"], 1e18), min(hav(r["lat"], r["lon"], y, x) for y, x, _ in st))
    expected = sorted((r["dr_no"], div) for r in rows for y, x, div in st
                      if abs(hav(r["lat"], r["lon"], y, x) - best[r["dr_no"]]) < 1e-9)
    assert got == expected
