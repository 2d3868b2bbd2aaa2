"""Landed CSV files as numbered lines, from a folder in batch.

Each file is read whole (``wholetext``) and split into lines numbered from 1, so the
header is line 1 of its own file and every line keeps its position; the result has the
``file_name``, ``line_no``, ``line`` shape that ``taxiflow.operators.landing`` scans.
``file_name`` is the path relative to the parent of the folder, so a folder named
``landing`` yields ``landing/<tenant>/<date>/<name>.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_part(spark: SparkSession, path: str) -> str:
    """The path component of a qualified path, without scheme, authority or final slash."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def relative_name(spark: SparkSession, root: str):
    parent = path_part(spark, root).rsplit("/", 1)[0] + "/"
    return F.regexp_extract(F.col("_metadata.file_path"), r"\Q" + parent + r"\E(.*)$", 1)


def file_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of whole files (``file_name``, ``text``); a final line break ends the last line."""
    body = F.regexp_replace(F.col("text"), r"\r?\n$", "")
    return files.select("file_name", F.posexplode(F.split(body, r"\r?\n")).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``*.csv`` file under ``root``, numbered within its file."""
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(root)
    )
    return file_lines(files.select(relative_name(spark, root).alias("file_name"), F.col("value").alias("text")))
