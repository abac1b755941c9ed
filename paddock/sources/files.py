"""CSV exchange files: per-race prediction and result files.

Prediction and result tables are also exchanged as one CSV file per race,
with the race named in the file name (spaces as underscores). These
functions scan such folders in one pass, taking the race from each row's
file name, detect the key and label columns by name, and write tables back
as one folder per race.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import re
import uuid
from functools import reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import strip_ws
from paddock.session import ship_package

# Names searched, in order, for the finishing-position column of a file.
LABEL_NAMES = ["FinishPosition_actual", "FinishPosition", "Position_actual", "Position"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV file or folder with a header row; types are declared when a
    schema is given and inferred otherwise."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_race_files(spark: SparkSession, folder: str, schema: T.StructType | None = None,
                    year_pattern: str = r"(\d{4})") -> DataFrame:
    """Every ``.csv`` file of a folder as one table, with ``race_file``,
    ``season`` and ``event_name`` taken from each row's file name
    (underscores back to spaces). Without a schema every column is read as
    text (car numbers stay text); ``standard_file`` casts the label."""
    rows = (spark.read.option("header", True).option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", True))
    if schema is not None:
        rows = rows.schema(schema)
    df = rows.csv(folder)
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)
    event = F.regexp_replace(F.regexp_replace(name, r"^(predictions|results)_?|_results$", ""),
                             r"_?" + year_pattern + r"_(predicted_)?", " ")
    return (df.withColumn("race_file", name)
            .withColumn("season", F.regexp_extract(name, year_pattern, 1).cast("int"))
            .withColumn("event_name", F.trim(F.regexp_replace(event, "_", " "))))


def detect_columns(df: DataFrame) -> tuple[str, str | None]:
    """(key, label) columns of a prediction or result file: the key is the
    first column whose name contains 'driver' (ignoring case), the label the
    first present of ``LABEL_NAMES``."""
    key = next((c for c in df.columns if "driver" in c.lower()), None)
    if key is None:
        raise ValueError(f"no driver column in {df.columns}")
    label = next((c for c in LABEL_NAMES if c in df.columns), None)
    return key, label


def normalise_key(c) -> F.Column:
    """Driver key as text, white space stripped, upper-cased."""
    return F.upper(strip_ws(F.col(c).cast("string") if isinstance(c, str) else c.cast("string")))


def standard_file(df: DataFrame, key: str | None = None, label: str | None = None) -> DataFrame:
    """A file's rows with ``driver_key`` and ``position`` columns, taking
    explicitly named columns over detected ones."""
    found_key, found_label = detect_columns(df)
    key, label = key or found_key, label or found_label
    out = df.withColumn("driver_key", normalise_key(key))
    if label is not None:
        out = out.withColumn("position", F.expr(f"try_cast(`{label}` AS DOUBLE)"))
    return out


def write_race_files(df: DataFrame, path: str, race_cols: tuple[str, ...] = ("season", "event_name")
                     ) -> None:
    """One CSV folder per race (header row), replacing only the races present."""
    (df.repartition(*race_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("header", True)
     .partitionBy(*race_cols).csv(path))


# Characters that some file system can't hold in a name; written as %XX.
_UNSAFE = re.compile(r'[%/\\:*?"<>|\x00-\x1f]')


def safe_name(text: str) -> str:
    """``text`` as part of a file name; ``unquote`` gives it back whole."""
    return _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", text)


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system of ``path``, and the path within it."""
    fs, base = pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs, base.rstrip("/")


def write_named_files(rows: DataFrame, path: str) -> int:
    """Write one CSV file, with a header row, for each pair of ``folder`` and
    ``file`` in ``rows``; the other columns are its content. Returns the number
    of files.

    Spark's own writer can't name files, so the task that holds a file's rows
    writes it through Arrow's file systems. A file appears whole or not at all.
    A file holds one race's field.
    """
    ship_package(rows.sparkSession)
    content = [c for c in rows.columns if c not in ("folder", "file")]

    def write(key, pdf: pd.DataFrame) -> pd.DataFrame:
        fs, base = _file_system(path)
        folder = "/".join([base, *[safe_name(p) for p in key[0]]])
        fs.create_dir(folder, recursive=True)
        part = f"{folder}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(part) as out:
            out.write(pdf[content].to_csv(index=False).encode())
        fs.move(part, f"{folder}/{safe_name(key[1])}")
        return pd.DataFrame({"files": [1]})

    text = rows.select("folder", "file", *[F.col(c).cast("string").alias(c) for c in content])
    return text.groupBy("folder", "file").applyInPandas(write, "files long").count()


def files_below(spark: SparkSession, path: str) -> DataFrame:
    """Paths, relative to ``path``, of all files at any depth below it. Hidden
    ones, which start with a dot or an underscore, are left out.

    Tasks list the folders, level by level. A season's archive can hold a
    million small files, so their names never pass through Spark's driver."""
    ship_package(spark)

    def entries(batches):
        fs, base = _file_system(path)
        for pdf in batches:
            for folder in pdf["path"]:
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pd.DataFrame(
                    [(f"{folder}/{f.base_name}".lstrip("/"), f.type == pafs.FileType.Directory)
                     for f in found if not re.match(r"\.|_[^=]*$", f.base_name)],
                    columns=["path", "is_folder"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    folders, files = spark.createDataFrame([("",)], "path string"), []
    while not files or not folders.isEmpty():
        listed = (folders.repartition(tasks).mapInPandas(entries, "path string, is_folder boolean")
                  .persist())
        files.append(listed.filter("not is_folder").select("path"))
        folders = listed.filter("is_folder").select("path")
    return reduce(DataFrame.unionByName, files).repartition(tasks)


_FILE_ROWS = "folder array<string>, file string, driver_key string, value double"


def _file_rows(root: str, pattern: str, names: list[str]):
    """Reader of the CSV files that fit ``pattern``: driver key and the first
    present column of ``names``, by each file's own header. A file without rows
    gives one row without a driver."""
    def number(text):
        try:
            return float(text)
        except ValueError:
            return None

    def parse(path: str, text: str):
        *folder, name = [unquote(p) for p in path.split("/")]
        head, *rows = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
        key = next((i for i, c in enumerate(head) if "driver" in c.lower()), None)
        value = next((head.index(c) for c in names if c in head), None)
        found = [] if key is None or value is None else [
            (folder, name, r[key].strip().upper(), number(r[value]))
            for r in rows if len(r) > max(key, value)]
        return found or [(folder, name, None, None)]

    def run(batches):
        fs, base = _file_system(root)
        for pdf in batches:
            out = []
            for path in pdf["path"]:
                if fnmatch.fnmatchcase(path.rpartition("/")[2], pattern):
                    with fs.open_input_stream(f"{base}/{path}", compression=None) as file:
                        out += parse(path, file.read().decode(errors="replace"))
            yield pd.DataFrame(out, columns=["folder", "file", "driver_key", "value"])
    return run


def read_named_files(spark: SparkSession, path: str, pattern: str, names: list[str]) -> DataFrame:
    """Every CSV file below ``path`` whose name fits ``pattern``: its folders
    and name, and per row the driver and the value of the first column of
    ``names`` that the file has. Files may differ in their columns."""
    return files_below(spark, path).mapInPandas(_file_rows(path, pattern, names), _FILE_ROWS)
