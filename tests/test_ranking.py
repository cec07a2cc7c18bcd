from pyspark.sql import functions as F

from beatline.operators import bottom_k, top_k_per_group
from beatline.plans.calendar import top_months


def test_ties_go_to_lower_month(spark):
    df = spark.createDataFrame([(2015, m, 10) for m in (4, 2, 9, 7)], "year int, month int, n long")
    got = top_k_per_group(df, ["year"], [F.col("n").desc(), F.col("month").asc()], 3).orderBy("rank").collect()
    assert [(r.month, r.rank) for r in got] == [(2, 1), (4, 2), (7, 3)]


def test_bottom_k_puts_nulls_first(spark):
    df = spark.createDataFrame([("a", 5), ("b", None), ("c", 1), ("d", 3)], "zip string, income int")
    got = bottom_k(df, "income", 3, [F.col("zip")]).collect()
    assert [r.zip for r in got] == ["b", "c", "d"]
    assert [r.zip for r in bottom_k(df, "income", 2, [F.col("zip")], drop_nulls=True).collect()] == ["c", "d"]


def test_top_months_counts_rows_and_null_dates(spark):
    rows = [("1", "01/05/2015 12:00:00 AM"), (None, "01/06/2015 12:00:00 AM"), ("3", "01/07/2015 12:00:00 AM"),
            ("4", "bad"), ("5", "02/01/2015 12:00:00 AM")]
    df = spark.createDataFrame(rows, "dr_no string, date_occ string")
    got = {(r.year, r.month): (r.incident_count, r.rank) for r in top_months(df).collect()}
    assert got == {(2015, 1): (3, 1), (2015, 2): (1, 2), (None, None): (1, 1)}


def test_join_ranked_keeps_empty_slots_and_repeated_keys(spark):
    from beatline.operators import join_ranked
    dim = spark.createDataFrame([("90001", 900), ("90002", 800), ("90002", 700), ("90003", 100)], "zip string, income int")
    facts = spark.createDataFrame([("90002", "a"), ("90003", "b")], "zip string, v string")
    got = sorted(r.v for r in join_ranked(facts, dim, "zip", [F.col("income").desc()], 3).collect())
    # 90001 takes a slot without facts; 90002 is chosen twice, so its fact matches twice.
    assert got == ["a", "a"]


def test_count_by_counts_rows_or_non_null_values(spark):
    from beatline.operators import count_by
    df = spark.createDataFrame([("x", "1"), ("x", None), (None, "3")], "k string, id string")
    assert sorted(map(tuple, count_by(df, "k").collect()), key=str) == sorted([("x", 2), (None, 1)], key=str)
    assert sorted(map(tuple, count_by(df, "k", of="id").collect()), key=str) == sorted([("x", 1), (None, 1)], key=str)
