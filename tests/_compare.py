"""Order-insensitive comparison of a Spark result with DuckDB rows."""

import datetime
import math

import duckdb

TABLES = ("incidents_2010s", "incidents_2020s", "incident_lines", "geocodes", "incomes", "stations", "arrests")


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    try:
        return (1, round(float(v), 6))  # Decimal
    except (TypeError, ValueError):
        return (5, str(v))


def normalise(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, base_dir: str, sql: str):
    cols, expected = duckdb_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalise([tuple(r) for r in df.collect()])
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatches, mismatches[:5]
