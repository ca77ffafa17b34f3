"""Delimited export files: tolerant reads, folders of files, series files, writers.

Exports are ``;``-separated text with a header.  Every column is read as
text (types are applied by the cleaning rules), fields belong to columns by
header name, short lines are padded with NULLs, and lines with more fields than
their header are set apart.  Because Spark binds CSV columns by position,
files are grouped by their header and each group is scanned on its own before
the groups are combined by column name.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadcast.functions.parse import MISSING_TOKENS
from loadcast.operators.clean import TASK_COLUMNS

_RECORD = "_record"
#: Text that stands for a null when written text is read; an empty field then stays apart from an empty text.
_NO_TEXT = "\u0001"
#: How tables are written as text, so that every value reads back as it was.
TEXT_FORMAT = {"header": True, "sep": ";", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _fields(record: Column, sep: str) -> Column:
    """Number of fields in a raw record; separators, quotes and line breaks inside quoted fields do not count."""
    unquoted = F.regexp_replace(record, rf'(?<=^|\Q{sep}\E)"(?:[^"]++|"")*+"', "")
    return F.size(F.split(unquoted, rf"\Q{sep}\E", -1))


def read_delimited(spark: SparkSession, paths, columns: list[str], sep: str = ";", encoding: str = "utf-8",
                   source: str | None = None, missing: tuple[str, ...] = MISSING_TOKENS, rejected: str | None = None,
                   line_breaks: bool = True) -> DataFrame:
    """Files sharing the header ``columns``, all as text.

    ``source`` names a further column for the name of the file that holds each
    line.  Text in ``missing`` (trimmed, in any case) and empty fields become NULL.
    Lines with too many fields are left out, unless ``rejected`` names a column for their
    text: then they are rows with that column and ``source`` alone.  Of columns with the same
    name, in upper or lower case, the first counts.

    With ``line_breaks`` quoted values may hold line breaks, and a file is read by
    one task; without them large files are split.
    """
    schema = StructType([StructField(f"_{k}", StringType()) for k in range(len(columns))] + [StructField(_RECORD, StringType())])
    # Spark notices a surplus field only while it reads all columns.
    lines = (spark.read.schema(schema).option("header", True).option("sep", sep).option("encoding", encoding)
             .option("escape", '"').option("multiLine", line_breaks).option("columnPruning", False)
             .option("columnNameOfCorruptRecord", _RECORD).csv(paths))
    too_long = F.col(_RECORD).isNotNull() & (_fields(F.col(_RECORD), sep) > len(columns))

    def value(c: Column) -> Column:
        present = ~too_long & (c != "")
        return F.when(present & ~F.lower(F.trim(c)).isin(*missing) if missing else present, c)

    first = {name.lower(): k for k, name in reversed(list(enumerate(columns)))}
    extra = [F.col("_metadata.file_name").alias(source)] if source else []
    if rejected:
        extra.append(F.when(too_long, F.col(_RECORD)).alias(rejected))
    else:
        lines = lines.where(~too_long)
    return lines.select(*[value(F.col(f"_{k}")).alias(columns[k]) for k in sorted(first.values())], *extra)


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob on any Hadoop file system (file listing only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(conf).globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def header_of(spark: SparkSession, path: str, sep: str = ";", encoding: str = "utf-8") -> tuple[str, ...]:
    """Column names in the first line of a file, read from its file system without a Spark job."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(file.getFileSystem(conf).open(file), encoding))
    try:
        first = lines.readLine()
    finally:
        lines.close()
    return tuple(next(csv.reader([(first or "").lstrip("\ufeff")], delimiter=sep), ()))


def read_folder(spark: SparkSession, folder: str, glob: str = "*.csv", sep: str = ";", **options) -> DataFrame:
    """Every export in ``folder`` as one text table, with one scan per header layout.

    Empty files are left out; a folder without any lines gives a table without
    columns.  ``options`` are those of ``read_delimited``.
    """
    paths = list_files(spark, f"{folder.rstrip('/')}/{glob}")
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda path: header_of(spark, path, sep), paths))
    groups: dict[tuple, list[str]] = {}
    for path, header in zip(paths, headers):
        groups.setdefault(header, []).append(path)
    frames = [read_delimited(spark, some, list(cols), sep, **options) for cols, some in groups.items() if cols]
    if not frames:
        return spark.createDataFrame([], StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_task_exports(spark: SparkSession, folder: str, rejected: str | None = None) -> DataFrame:
    """Task exports of a folder with the columns that cleaning expects.

    Headers may be in upper or lower case.  Columns that no file has are NULL,
    others are dropped.  Ids may end in ``.0``, as tools that know no missing whole
    numbers write them; other text that is no whole number becomes NULL.  Text such as
    ``NA`` stays, as the cleaning rules judge it.  ``rejected`` is as in ``read_delimited``.
    """
    lines = read_folder(spark, folder, source="source_file", missing=(), rejected=rejected)
    found = {c.lower(): F.col(f"`{c}`") for c in lines.columns}
    text = {c: found.get(c, F.lit(None)).cast("string") for c in [*TASK_COLUMNS, *([rejected] if rejected else [])]}
    return lines.select(*[(F.regexp_replace(v, r"\.0*$", "").try_cast("long") if c in ("task_id", "region_id") else v).alias(c) for c, v in text.items()])


def read_series_folder(spark: SparkSession, folder: str, columns: list[str],
                       exclude: str | None = None, sep: str = ",") -> DataFrame:
    """Series files of a folder in one scan; ``series_id`` is the file name without ``.csv``."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("sep", sep)
          .csv(f"{folder.rstrip('/')}/*.csv")
          .withColumn("series_id", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)[.]csv$", 1)))
    if exclude:
        df = df.where(F.col("series_id") != exclude)
    return df


def write_text(df: DataFrame, path: str) -> None:
    """A new folder of ``;``-separated files with a header, for readers outside Spark.

    Numbers have full precision and times microseconds.  An empty text is written in
    quotes and a null as nothing, and separators, quotes, line breaks and outer spaces survive.
    """
    df.write.options(**TEXT_FORMAT).csv(path)


def read_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``write_text`` wrote."""
    return spark.read.schema(schema).options(**{**TEXT_FORMAT, "nullValue": _NO_TEXT, "emptyValue": "", "multiLine": True}).csv(path)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """A new folder of Parquet files with one folder per value of ``by``.

    The ``rebalance`` hint groups rows by key and lets adaptive execution
    size the writer tasks from the measured shuffle: a key holding a third
    of the rows is split over as many tasks as its size needs, and small
    keys share tasks instead of leaving many tiny files.
    """
    df.hint("rebalance", *by).write.partitionBy(*by).parquet(path)


def write_results(df: DataFrame, path: str, keys: list[str], order: str, fields: list[str]) -> None:
    """A new folder of JSON documents, one per key, with the key's rows as an array in the order of ``order``.

    Meant for result sets of bounded size per key, such as one forecast
    horizon per model, series and metric; raw rows belong in
    ``write_partitioned``.
    """
    rows = F.array_sort(F.collect_list(F.struct(order, *fields)))
    write_json(df.groupBy(*keys).agg(rows.alias("rows")), path)


def write_json(df: DataFrame, path: str) -> None:
    """A new folder of JSON lines; nulls are written, in arrays at their place."""
    df.write.option("ignoreNullFields", False).option("timestampNTZFormat", TEXT_FORMAT["timestampNTZFormat"]).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``write_json`` wrote."""
    return spark.read.schema(schema).option("timestampNTZFormat", TEXT_FORMAT["timestampNTZFormat"]).json(path)


def read_result_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, body)`` of every ``*.json`` under ``<root>/<folder>/params/``, paths relative to root."""
    text = spark.read.option("wholetext", True).text(f"{root.rstrip('/')}/*/params/*.json")
    full = F.col("_metadata.file_path")
    rel = F.regexp_extract(full, r"([^/]+/params/[^/]+)$", 1)
    return text.select(F.concat(F.lit("plots/"), rel).alias("path"), F.col("value").alias("body"))
