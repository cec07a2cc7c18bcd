import csv
import io
import os
import tempfile

from pyspark.sql import functions as F

from beatline.plans.quality import export_file_checks
from beatline.plans.strategies import physical_plan
from beatline.sources.layouts import EXPORT_COLUMNS
from beatline.sources.lines import count_fields, drop_header_lines, first_lines, parse_lines

HEADER = ",".join(EXPORT_COLUMNS)


def lines_df(spark, values):
    rows = [(i + 1, "f.csv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")


def test_quoted_fields_empty_and_short_lines(spark):
    long_line = ",".join(["a", '"b,c"', "", '"q ""x"", y"', '""'] + ["z"] * 23)
    df = parse_lines(lines_df(spark, [long_line, "1,2"]))
    rows = df.orderBy("line_id").collect()
    assert [rows[0][c] for c in EXPORT_COLUMNS[:5]] == ["a", "b,c", None, 'q "x", y', None]
    assert rows[1]["dr_no"] == "1" and rows[1]["date_rptd"] == "2" and rows[1]["lon"] is None


def test_header_lines_removed_everywhere(spark):
    data = lines_df(spark, [HEADER, "1,x", HEADER, "2,y"])
    kept = drop_header_lines(data).orderBy("line_id").select("value").collect()
    assert [r[0] for r in kept] == ["1,x", "2,y"]


def test_field_count_matches_python_csv(spark):
    values = ['a,"b,c",d', 'x,"q ""y"", z",,', "", "1,2,3", '"",""']
    got = [r[0] for r in lines_df(spark, values).select(count_fields(F.col("value"))).orderBy("line_id").collect()]
    expected = [len(next(csv.reader(io.StringIO(v)))) if v else 1 for v in values]
    assert got == expected


def test_csv_readers_by_header_and_prefix(spark, scratch_dir):
    from beatline.sources import read_csv_header, read_csv_prefix
    folder = os.path.join(scratch_dir, "export")
    os.makedirs(folder)
    # A made-up two-line export with a quoted comma in the premise field.
    fields = [f"v{i}" for i in range(28)]
    fields[15] = '"SHOP, RETAIL"'
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write(HEADER + "\n" + ",".join(fields) + "\n")
    by_name = read_csv_header(spark, folder).collect()[0]
    assert by_name["premis_desc"] == "SHOP, RETAIL" and by_name["lon"] == "v27"
    prefix = read_csv_prefix(spark, folder, 4)
    assert prefix.columns == list(EXPORT_COLUMNS[:4]) and prefix.collect()[0]["time_occ"] == "v3"


def test_very_long_quoted_fields_are_counted(spark):
    lines = lines_df(spark, [HEADER, ",".join(['"' + "a,b" * 40_000 + '"'] + ["x"] * 27), HEADER, "1,2"])
    checks = export_file_checks(lines)
    r = checks.collect()[0]
    assert (r.line_count, r.header_lines, r.data_lines, r.short_lines, r.long_lines, r.max_line_no) == (4, 2, 2, 1, 0, 4)


def test_lines_are_never_shuffled(spark):
    lines = spark.read.schema("line_id long, file_name string, line_no long, value string").parquet(
        _written(lines_df(spark, [HEADER, "1,2"])))
    for df in (export_file_checks(lines), parse_lines(drop_header_lines(lines))):
        moved = [x for x in physical_plan(df).split("\n\n") if "Exchange\n" in x and "Broadcast" not in x]
        assert not any("line_id" in x for x in moved)
    assert "Join LeftAnti" not in physical_plan(drop_header_lines(lines))


def _written(df):
    path = os.path.join(tempfile.mkdtemp(prefix="beatline-lines-"), "lines")
    df.write.parquet(path)
    return path


def test_first_lines_of_text_files(spark, scratch_dir):
    for name, text in (("a", "head a\nx\nhead a\n"), ("b", "head b\n"), ("c", "head a\ny\n")):
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    assert sorted(r.value for r in first_lines(spark, scratch_dir).collect()) == ["head a", "head b"]
