"""CSV export comes back unchanged; delivered CSV files are typed or quarantined."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetrisk.plans import jobs
from fleetrisk.sources import LOG_NAMES, csv

# made-up text with everything that breaks careless CSV
ODD = ["a\r\nb", "\r", "\n", '"', '""', "\\", '\\"', "a,b", " a ", "", None, "#c", "null", "NaN", " ", '"a', 'a"', "é\t", "\\n"]


def test_every_value_survives_the_round_trip(spark, scratch):
    at = lambda i: dt.datetime(2015, 1, 1, 6, 0, 0, 123450 + i)
    rows = [(o, i, i / 7 if i % 5 else None, at(i), dt.date(2015, 1, 1), o) for i, o in enumerate(ODD)]
    rows += [(None, None, float("nan"), None, None, None), ("", None, 1e-300, None, None, None), (None, 1, float("-inf"), None, None, "")] * 2
    df = spark.createDataFrame(rows, "t string, i int, d double, ts timestamp_ntz, day date, u string").repartition(3)
    path = os.path.join(scratch, "x")
    for _ in range(2):  # the second export replaces the first
        csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema)
    assert csv.compare_rows(df, back) == (len(rows), 0)
    assert df.exceptAll(back).count() == 0 and back.count() == len(rows)
    for name in os.listdir(path):
        if name.endswith(".csv"):
            assert open(os.path.join(path, name)).readline() == "t,i,d,ts,day,u\n"
    nothing = df.filter("false")
    csv.write_csv(nothing, path)
    assert csv.compare_rows(nothing, csv.read_csv(spark, path, df.schema)) == (0, 0)


def test_a_large_export_is_split_into_files(spark, scratch):
    df = spark.range(0, 250, 1, 1)
    csv.write_csv(df, f"{scratch}/x", rows_per_file=100)
    back = csv.read_csv(spark, f"{scratch}/x", df.schema)
    assert len(back.inputFiles()) == 3 and csv.compare_rows(df, back) == (250, 0)


def test_changed_rows_are_counted_with_their_copies(spark):
    make = lambda rows: spark.createDataFrame(rows, "a string, b string")
    kept = [("x", None), (None, "x"), ("", None), ("y", "y"), ("y", "y"), ("y", "y")]
    assert csv.compare_rows(make(kept), make([(None, "x"), (None, "x"), (None, ""), ("y", "y")])) == (4, 4)


def test_types_are_inferred_and_broken_records_kept(spark, scratch):
    files = {
        "telemetry": "datetime,machineID,volt,rotate,pressure,vibration\n"
        "2015-01-01 06:00:00,5,1.5,NaN,,7\n2015-01-01 07:00:00,6,2,3.5,,8\n2015-01-01 07:00:00,6,2,3.5,,8\n2015-01-01 08:00:00,#7,2,3,,8\n2015-01-01 09:00:00,8,2,3,8\n",
        "errors": 'datetime,machineID,errorID\n2015-01-01 06:00:00,5,""\n2015-01-01 06:00:00,5,\nlater,5,"a,b"\n2015-01-01 06:00:00,5,"a,b"\n',
        "maintenance": "datetime,machineID,comp\n",
        "failures": "datetime,machineID,failure\n1,2,3,4\n",
        "machines": "machineID,model,age\n1,7,x\n2,8,y\n3,z,4\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.join(scratch, f"{name}.csv"))
        with open(os.path.join(scratch, f"{name}.csv", "part.csv"), "w") as f:
            f.write(text)
    for _ in range(2):
        got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.csv_log_ingest(spark, scratch, scratch).collect()}
    assert got["telemetry", "datetime"] == ("timestamp_ntz", 3, 5, 2, 3) and got["telemetry", "machineID"] == ("bigint", 3, 5, 2, 3)
    assert got["telemetry", "rotate"] == ("double", 3, 5, 2, 3) and got["telemetry", "pressure"] == ("string", 0, 5, 2, 3)
    assert got["errors", "errorID"] == ("string", 2, 4, 1, 3)
    assert {got["maintenance", c] for c in ("datetime", "machineID", "comp")} == {("string", 0, 0, 0, 0)}
    assert got["failures", "failure"] == ("string", 0, 1, 1, 0)
    assert got["machines", "model"] == ("bigint", 2, 3, 1, 2) and got["machines", "age"][0] == "string"
    assert len(got) == sum(len(t.split("\n")[0].split(",")) for t in files.values()) and {t for t, _ in got} == set(LOG_NAMES)
    broken = {(r.table_name, r.record) for r in spark.read.parquet(f"{scratch}/csv_quarantine").collect()}
    assert broken == {
        ("telemetry", "2015-01-01 08:00:00,#7,2,3,,8"), ("telemetry", "2015-01-01 09:00:00,8,2,3,8"),
        ("errors", 'later,5,"a,b"'), ("failures", "1,2,3,4"), ("machines", "3,z,4"),
    }
    assert {r.errorID for r in spark.read.parquet(f"{scratch}/typed/errors").collect()} == {"", None, "a,b"}


def test_records_are_parsed_once_and_only_fitting_text_is_cast(spark, scratch):
    with open(os.path.join(scratch, "x.csv"), "w") as f:
        f.write("a,b,c\n1,2.5,2015-01-01 06:00:00\n#2,x,\n")
    rows = csv.typed_records(csv.read_records(spark, f"{scratch}/x.csv"), {"a": "bigint", "b": "double", "c": "timestamp_ntz"})
    for part in (rows.filter("broken is null").select("row.*"), rows.filter("broken is not null").select("broken", "record")):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_csv(") == 1 and plan.count("RLIKE") == plan.count("try_cast(") == 3
    assert [tuple(r)[:2] for r in rows.filter("broken is not null").collect()] == [("#2,x,", "a is no bigint")]


def test_patterns_leave_out_no_value_that_fits(spark):
    texts = ["12", " +12\t", "-0", "1.", "-.5", "1e-5", "-1.5E+3f", "0x1.8p3", "NaN", "nan", "-Infinity", "+inf", "iNf ", "2015", "2015-1", "-2015-01-01",
             "2015-01-01T06:00:00.000001", " 2015-01-01 06:00 ", "12:30", "T12:30", "9223372036854775808", "12\n", "1L", "1d", "+", "", "x", "#1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for kind in csv.INFERRED:
        both = df.select("t", F.col("t").try_cast(kind).cast("string").alias("plain"), csv.cast_text(F.col("t"), kind).cast("string").alias("got")).collect()
        assert [r.t for r in both if r.plain != r.got] == [] and any(r.got for r in both)


def test_export_of_all_tables_comes_back_unchanged(spark, data_root, scratch):
    rows = jobs.csv_export(spark, os.path.join(data_root, "sf0.001"), out_dir=scratch).collect()
    assert {r.output for r in rows} == set(jobs.EXPORTED) and all(r.rows_changed == 0 for r in rows)
    assert {r.output: r.row_count for r in rows}["daily_timeline"] == spark.read.parquet(f"{scratch}/daily_timeline").count() > 0
