"""Reports without reference SQL, checked against plain Python over the same rows."""

import csv
import io
import itertools
import math
import os
from collections import Counter, defaultdict

import pytest

from beatline.plans import calendar, codes, dayparts, hotspots, ingest, models, places, quality, stations
from beatline.plans._inputs import all_incidents, table
from beatline.sources.layouts import EXPORT_COLUMNS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(spark, base):
    return [r.asDict() for r in all_incidents(spark, base).collect()]


def codes_of(m):
    return [c for c in (m or "").split(" ") if c]


def test_mocode_pairs(spark, base):
    got = {(r.code_a, r.code_b): r.pair_count for r in codes.mocode_pairs(all_incidents(spark, base), 5).collect()}
    counter = Counter()
    for r in rows_of(spark, base):
        for a, b in itertools.combinations(sorted(set(codes_of(r["mocodes"]))), 2):
            counter[(a, b)] += 1
    assert got == {k: v for k, v in counter.items() if v >= 5}


def test_column_profile(spark, base):
    exports = {n: table(spark, base, n) for n in ("incidents_2010s", "incidents_2020s")}
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.column_profile(exports).collect()}
    for name, df in exports.items():
        pdf = df.toPandas()
        for c in EXPORT_COLUMNS:
            s = pdf[c]
            nonnull = s.dropna()
            empty = int(sum(1 for v in nonnull if isinstance(v, str) and v.strip(" ") == ""))
            assert got[(name, c)] == (len(s), int(s.isna().sum()), empty, int(nonnull.nunique())), c


def test_report_number_conflicts(spark, base):
    got = {r.dr_no: (r.row_count, r.version_count, list(r.statuses))
           for r in quality.report_number_conflicts(all_incidents(spark, base)).collect()}
    groups = defaultdict(list)
    for r in rows_of(spark, base):
        groups[r["dr_no"]].append(r)
    expected = {k: (len(v), len({tuple(sorted(x.items(), key=lambda kv: kv[0])) for x in v}),
                    sorted({x["status"] for x in v if x["status"] is not None}))
                for k, v in groups.items() if len(v) > 1}
    assert got == expected


def test_export_file_checks_and_line_parsing(spark, base):
    lines = table(spark, base, "incident_lines").toPandas()
    got = {r.file_name: tuple(r)[1:] for r in quality.export_file_checks(table(spark, base, "incident_lines")).collect()}
    parsed = {r.line_id: r for r in ingest.parse_incident_lines(table(spark, base, "incident_lines")).collect()}
    all_headers = set(lines.loc[lines.line_no == 1, "value"])
    for f, g in lines.groupby("file_name"):
        header = g.loc[g.line_no == 1, "value"].iloc[0]
        is_h = g.value == header
        n = [len(next(csv.reader(io.StringIO(v)))) if v else 1 for v in g.value[~is_h]]
        assert got[f] == (len(g), int(is_h.sum()), int((~is_h).sum()), sum(x < 28 for x in n),
                          sum(x > 28 for x in n), int(g.line_no.max()))
    for _, row in lines.iterrows():
        if row.value in all_headers:
            assert row.line_id not in parsed
            continue
        fields = next(csv.reader(io.StringIO(row.value))) if row.value else [""]
        fields = (fields + [""] * 28)[:28]
        assert [parsed[row.line_id][c] for c in EXPORT_COLUMNS] == [v if v != "" else None for v in fields]


def test_rollup_levels_sum_to_total_and_pivot_matches(spark, base):
    inc = all_incidents(spark, base)
    total = inc.count()
    levels = Counter()
    for r in dayparts.counts_rollup_area_year_part(inc).collect():
        levels[r.level] += r.incident_count
    assert levels == {0: total, 1: total, 2: total, 3: total}
    by_part = Counter()
    for r in dayparts.day_parts_by_premise(inc).collect():
        by_part[r.part_of_day] += r.incident_count
    piv = dayparts.part_of_day_by_year_pivot(inc).collect()
    assert sum(r.morning + r.afternoon + r.evening + r.night for r in piv) <= sum(by_part.values())


def test_approximate_reports_within_promised_error(spark, base):
    inc = all_incidents(spark, base)
    pdf = inc.toPandas()
    loc = pdf[(pdf.lat.notna()) & (pdf.lon.notna()) & (pdf.lat != 0) & (pdf.lon != 0)]
    for r in places.approx_distinct_places_by_area(inc).collect():
        g = loc[loc.area.isna()] if r.area is None else loc[loc.area == r.area]
        exact = len(set(zip(g.lat, g.lon)))
        assert r.incident_count == len(g)
        assert abs(r.place_estimate - exact) <= 0.05 * exact + 1e-9 and r.place_estimate >= 1
    dist = stations.with_assigned_station(stations.firearm_located(inc), table(spark, base, "stations")).toPandas()
    for r in stations.approx_distance_percentiles_by_division(inc, table(spark, base, "stations")).collect():
        d = sorted(dist.loc[dist.division == r.division, "distance_km"])
        n = len(d)
        for p, v in ((0.5, r.p50_km), (0.9, r.p90_km)):
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n + 1


def test_quarantine_reasons(spark, base):
    exports = {n: table(spark, base, n) for n in ("incidents_2010s", "incidents_2020s")}
    got = quality.quarantine_invalid_incidents(exports).collect()
    assert all(list(r.reasons) == sorted(r.reasons) and r.reasons for r in got)
    clean, bad = quality.split_valid(exports["incidents_2010s"])
    assert clean.count() + bad.count() == exports["incidents_2010s"].count()


def test_write_incidents_by_year_round_trip(spark, base, scratch_dir):
    inc = all_incidents(spark, base)
    path = os.path.join(scratch_dir, "by_year")
    ingest.write_incidents_by_year(inc, path)
    back = ingest.read_incidents_by_year(spark, path)
    expected = ingest.with_occurrence_year(inc)
    assert back.count() == expected.count()
    assert back.exceptAll(expected.select(back.columns)).count() == 0
    folders = [d for d in os.listdir(path) if os.path.isdir(os.path.join(path, d))]
    assert folders and all(d.startswith("year=") for d in folders)
    for r in back.groupBy("year").count().collect():
        name = "year=__HIVE_DEFAULT_PARTITION__" if r.year is None else f"year={r.year}"
        assert name in folders


def test_kmeans_matches_plain_lloyd(spark, base):
    inc, st = all_incidents(spark, base), table(spark, base, "stations")
    got = {r.cluster: r for r in hotspots.kmeans_firearm_hotspots(inc, st, rounds=5).collect()}
    pts = [(r.lat, r.lon) for r in stations.firearm_located(inc).select("lat", "lon").collect()]
    centres = sorted((r.area, r.y, r.x) for r in st.collect())
    for _ in range(5):
        assign = [min(centres, key=lambda c: ((p[0] - c[1]) ** 2 + (p[1] - c[2]) ** 2, c[0]))[0] for p in pts]
        new = []
        for lbl, cy, cx in centres:
            mine = [p for p, a in zip(pts, assign) if a == lbl]
            new.append((lbl, sum(p[0] for p in mine) / len(mine), sum(p[1] for p in mine) / len(mine)) if mine else (lbl, cy, cx))
        centres = new
    counts = Counter(assign)
    for lbl, cy, cx in centres:
        assert got[lbl].center_lat == pytest.approx(cy, abs=1e-9)
        assert got[lbl].center_lon == pytest.approx(cx, abs=1e-9)
        assert got[lbl].member_count == counts.get(lbl, 0)


def _auc(pos, neg):
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_arrest_model_ranks_and_is_calibrated(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    inc, arrests = all_incidents(spark, base), table(spark, base, "arrests")
    register = {r.dr_no for r in arrests.collect()}
    scored = models.arrest_outcome_model(inc, arrests).collect()
    assert len(scored) == inc.count()
    assert all(r.arrested == (r.incident_id in register) and 0 < r.arrest_probability < 1 for r in scored)
    assert abs(sum(r.arrest_probability - r.arrested for r in scored)) < 0.01 * len(scored)
    assert _auc([r.arrest_probability for r in scored if r.arrested][::5],
                [r.arrest_probability for r in scored if not r.arrested][::5]) > 0.75


def test_arrest_model_holds_on_later_years(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    inc, arrests = all_incidents(spark, base), table(spark, base, "arrests")
    found = models.arrest_outcome_model_evaluation(inc, arrests).collect()
    rows = models.arrest_features(inc, arrests)
    model = models.fit_arrest_model(rows.where("year < 2022"))
    later = models.score_arrests(model, rows.where("year >= 2022")).collect()
    share = rows.where("year < 2022").agg({"arrested": "count"}).first()[0]
    share = rows.where("year < 2022 and arrested").count() / share
    assert {r.area for r in found} == {r.area for r in later}
    for r in found:
        own = [(x.arrested, x.arrest_probability) for x in later if x.area == r.area]
        true, false = [p for y, p in own if y], [p for y, p in own if not y]
        assert (r.incident_count, r.arrest_count) == (len(own), len(true))
        assert r.auc == pytest.approx(_auc(true, false), abs=1e-3) if true and false else r.auc is None
        assert r.log_loss == pytest.approx(-sum(math.log(p if y else 1 - p) for y, p in own) / len(own), abs=1e-3)
        assert r.base_log_loss == pytest.approx(-sum(math.log(share if y else 1 - share) for y, _ in own) / len(own))
    assert sum(r.log_loss * r.incident_count for r in found) < 0.9 * sum(r.base_log_loss * r.incident_count for r in found)


def test_arrest_model_without_arrests(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    inc, arrests = all_incidents(spark, base), table(spark, base, "arrests")
    scored = models.arrest_outcome_model(inc, arrests.limit(0)).collect()
    assert len(scored) == inc.count() and all(not r.arrested and 0 < r.arrest_probability < 0.1 for r in scored)


def test_forecast_continues_each_area(spark, base):
    inc = all_incidents(spark, base)
    fc = models.forecast_monthly_counts(inc, horizon=3).toPandas()
    assert (fc.forecast_count >= 0).all()
    assert (fc.lower_95 <= fc.forecast_count + 1e-9).all() and (fc.forecast_count <= fc.upper_95 + 1e-9).all()
    assert (fc.groupby("area").size() == 3).all()


def test_trailing_windows_against_pandas(spark, base):
    inc = all_incidents(spark, base)
    got = {(r.area, r.year, r.month): (r.month_count, r.trailing_12) for r in calendar.rolling_12_month_by_area(inc).collect()}
    monthly = Counter()
    for key in got:
        monthly[key[0], key[1] * 12 + key[2] - 1] = got[key][0]
    for (area, y, m), (_, t12) in got.items():
        idx = y * 12 + m - 1
        assert t12 == sum(monthly.get((area, idx - k), 0) for k in range(12))


def test_upsert_is_idempotent(spark, base):
    older, newer = table(spark, base, "incidents_2010s"), table(spark, base, "incidents_2020s")
    once = quality.upsert_by_key(older, newer)
    twice = quality.upsert_by_key(once, newer)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_approx_delay_percentiles_within_rank_error(spark, base):
    from beatline.functions import parse_date
    inc = all_incidents(spark, base)
    pdf = inc.select("area", parse_date("date_occ").alias("o"), parse_date("date_rptd").alias("r")).toPandas()
    pdf = pdf.dropna(subset=["o", "r"])
    pdf["delay"] = [(r - o).days for o, r in zip(pdf.o, pdf.r)]
    for row in calendar.approx_median_report_delay_by_area(inc).collect():
        g = pdf[pdf.area.isna()] if row.area is None else pdf[pdf.area == row.area]
        d = sorted(g.delay)
        n = len(d)
        assert row.incident_count == n
        for p, v in ((0.5, row.p50_delay_days), (0.95, row.p95_delay_days)):
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n + 1


def test_forecast_trend_matches_least_squares(spark):
    import numpy as np
    from beatline.sources.layouts import EXPORT_SCHEMA
    # Made-up monthly series for one area: 10 + 2 per month, no seasonal effect beyond noise-free data.
    rows = []
    for m in range(24):
        for _ in range(10 + 2 * m):
            r = dict.fromkeys(EXPORT_SCHEMA.names)
            r.update(dr_no="x", area=5, date_occ=f"{m % 12 + 1:02d}/15/{2018 + m // 12} 12:00:00 AM")
            rows.append(tuple(r[n] for n in EXPORT_SCHEMA.names))
    fc = models.forecast_monthly_counts(spark.createDataFrame(rows, EXPORT_SCHEMA), horizon=2).orderBy("year", "month").collect()
    x = np.arange(24)
    slope, intercept = np.polyfit(x, 10 + 2 * x, 1)
    assert [(r.year, r.month) for r in fc] == [(2020, 1), (2020, 2)]
    for r, m in zip(fc, (24, 25)):
        assert r.forecast_count == pytest.approx(intercept + slope * m, abs=1e-6)
        assert r.lower_95 == pytest.approx(r.forecast_count, abs=1e-6)
        assert r.upper_95 == pytest.approx(r.forecast_count, abs=1e-6)


def test_year_filter_prunes_partition_folders(spark, data_root, scratch_dir):
    from pyspark.sql import functions as F
    from beatline.plans.strategies import physical_plan
    path = os.path.join(scratch_dir, "by_year")
    ingest.write_incidents_by_year(all_incidents(spark, os.path.join(data_root, "sf0.001")), path)
    one_year = ingest.read_incidents_by_year(spark, path).where(F.col("year") == 2015)
    plan = physical_plan(one_year)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert one_year.count() == one_year.where(F.year("occurred_on") == 2015).count()
