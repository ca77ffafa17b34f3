"""Write-then-read round trips of the export readers and writers.

The files below are made up for the test: small exports with bad tokens,
short and long lines, and two header layouts.
"""

import json
import os
import tempfile

from pyspark.sql import functions as F

from loadcast.operators import compare as C
from loadcast.plans import cleaning
from loadcast.sources import exports as X
from loadcast.sources import tables as T


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_tolerant_read_pads_short_drops_long_and_nulls_tokens(spark):
    d = tempfile.mkdtemp(prefix="loadcast-src-")
    write(os.path.join(d, "a.csv"), "a;b;c\n1;2;3\n4;5\n6;7;8;9\nNA;null;x\n")
    df = X.read_delimited(spark, os.path.join(d, "a.csv"), ["a", "b", "c"])
    got = {tuple(r) for r in df.collect()}
    assert got == {("1", "2", "3"), ("4", "5", None), (None, None, "x")}


def test_lines_with_too_many_fields_are_set_apart(spark):
    d = tempfile.mkdtemp(prefix="loadcast-src-")
    write(os.path.join(d, "a.csv"), 'a;b;unused;A\n1;"x; ""y""\nz ";u;9\n2\n3;"p;q";;;\n"4;\n";b;u;9;surplus\n')
    df = X.read_folder(spark, d, source="file", rejected="line", missing=())
    got = {tuple(r) for r in df.select("a", "b", "file", "line").collect()}
    assert got == {("1", 'x; "y"\nz ', "a.csv", None), ("2", None, "a.csv", None),
                   (None, None, "a.csv", '3;"p;q";;;'), (None, None, "a.csv", '"4;\n";b;u;9;surplus')}
    # The surplus field is noticed even if few columns are read.
    assert {r.a for r in X.read_folder(spark, d).select("a").collect()} == {"1", "2"}


def test_written_text_and_json_read_back_equal(spark):
    odd = [None, "", " ", " a ", "x; y", '"', '"q";"', "a\nb", "a\r\nb\r", "\\", '\\"', "#c", "ä漢😀", "NA", "null", "\t"]
    rows = [(k, a, b, [0.1 + 0.2, None, 1e-300][k % 3]) for k, (a, b) in enumerate((a, b) for a in odd for b in odd)]
    df = spark.createDataFrame(rows, "k int, a string, b string, d double").withColumn("t", F.expr("timestamp_ntz'2024-03-31 02:30:00.000001'"))
    nested = df.withColumn("list", F.array("d", F.lit(1.5), F.lit(None)))
    d = tempfile.mkdtemp(prefix="loadcast-src-")
    X.write_text(df, f"{d}/text")
    assert sorted(X.read_text(spark, f"{d}/text", df.schema).collect()) == sorted(df.collect())
    X.write_json(nested, f"{d}/json")
    assert sorted(X.read_json(spark, f"{d}/json", nested.schema).collect()) == sorted(nested.collect())


def test_folder_with_two_header_layouts(spark):
    d = tempfile.mkdtemp(prefix="loadcast-src-")
    write(os.path.join(d, "x1.csv"), "a;b\n1;2\n")
    write(os.path.join(d, "x2.csv"), "b;a\n3;4\n")
    df = X.read_folder(spark, d)
    assert sorted(tuple(r) for r in df.select("a", "b").collect()) == [("1", "2"), ("4", "3")]


def test_series_folder_and_writers(spark):
    d = tempfile.mkdtemp(prefix="loadcast-src-")
    for name in ("region_1", "all_regions", "incidents"):
        write(os.path.join(d, f"{name}.csv"), "ts,v\n2024-01-01 00:00:00,1\n")
    df = X.read_series_folder(spark, d, ["ts", "v"], exclude="incidents")
    assert sorted(r["series_id"] for r in df.collect()) == ["all_regions", "region_1"]
    out = os.path.join(d, "out")
    X.write_partitioned(df, out, ["series_id"])
    assert spark.read.parquet(out).count() == 2
    X.write_results(df.withColumn("k", F.lit(1)), os.path.join(d, "json"), ["series_id"], "ts", ["v"])
    assert spark.read.json(os.path.join(d, "json")).count() == 2


def test_result_files_from_folders(spark):
    root = tempfile.mkdtemp(prefix="loadcast-res-")
    os.makedirs(os.path.join(root, "sarima", "params"))
    os.makedirs(os.path.join(root, "lstm", "params"))
    write(os.path.join(root, "sarima", "params", "s1.csv_TOTAL_HOURLY_MINUTES_params.json"),
          json.dumps({"order": [1, 0, 0], "mae": 2.5, "mape": 0.1}))
    write(os.path.join(root, "lstm", "params", "s1.csv_TOTAL_HOURLY_MINUTES_params.json"),
          '{"metrics": {"MAE": 3.0, "MAPE": NaN}}')
    write(os.path.join(root, "lstm", "params", "s1.csv_TOTAL_HOURLY_MINUTES_status.json"), '{"row_idx": 1}')
    metrics = {r["model"]: r for r in C.result_metrics(X.read_result_files(spark, root)).collect()}
    assert metrics["sarima"]["mae"] == 2.5 and metrics["lstm"]["mae"] == 3.0
    assert metrics["lstm"]["mape"] is None and metrics["lstm"]["valid"]
    assert len(metrics) == 2


def test_partitioned_write_spreads_a_hot_key(spark):
    # One key holds nearly every row, with repeated rows among them.
    rows = [("hot", i % 500, float(i)) for i in range(2000)] + [("hot", 1, 1.0)] * 3 + [("cold", 0, 0.0)]
    df = spark.createDataFrame(rows, "series_id string, k int, v double")
    out = os.path.join(tempfile.mkdtemp(prefix="loadcast-part-"), "out")
    # A tiny target task size makes this small key count as oversized.
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2k")
    try:
        X.write_partitioned(df.repartition(8), out, ["series_id"])
    finally:
        spark.conf.set(key, before)
    back = spark.read.parquet(out)
    assert sorted(tuple(r) for r in back.select("series_id", "k", "v").collect()) == sorted(rows)
    files = [f for f in os.listdir(os.path.join(out, "series_id=hot")) if f.endswith(".parquet")]
    assert len(files) > 1


def test_cleaning_a_folder_of_exports_equals_cleaning_the_table(spark, data_root):
    tables = f"{data_root}/sf0.001"
    raw = T.incident_tasks(spark, tables)
    folder = tempfile.mkdtemp(prefix="loadcast-src-")
    for name, lines in raw.toPandas().groupby("source_file"):
        lines.drop(columns="source_file").rename(columns=str.upper).to_csv(os.path.join(folder, name), sep=";", index=False)
    write(os.path.join(folder, "empty.csv"), "")
    calendar = T.holiday_calendar(spark, tables)
    write(os.path.join(folder, "surplus.csv"), "task_id;region_id\n1;2;3\n")
    got, rejected = cleaning.clean_exports(spark, folder, calendar)
    want = cleaning.build_clean_incidents(spark, tables)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert [tuple(r) for r in rejected.collect()] == [("surplus.csv", "1;2;3")]


def test_a_folder_without_exports_gives_no_incidents(spark, data_root):
    calendar = T.holiday_calendar(spark, f"{data_root}/sf0.001")
    clean, rejected = cleaning.clean_exports(spark, tempfile.mkdtemp(prefix="loadcast-src-"), calendar)
    assert clean.count() == 0 and rejected.count() == 0
