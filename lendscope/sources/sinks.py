"""Writers for job outputs: replace-on-rerun tables, append-only logs and write-once files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` so that a rerun replaces what an earlier run wrote.

    With ``partition_by`` only the partitions present in ``df`` are replaced (dynamic
    partition overwrite), so rerunning one month or one window leaves the others alone.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_whole(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as all that the table holds, so that rows of an earlier run don't stay."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by or []).parquet(path)


def write_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows (run logs, alerts)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: How CSV files are written and read back, so that every value returns: blanks at the ends, quotes and backslashes
#: stay, and an empty string (quoted) is told from null (nothing).
CSV_OPTIONS = {"header": "true", "lineSep": "\n", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv_once(df: DataFrame, path: str) -> None:
    """Write a CSV with a header; do nothing when the target already exists."""
    df.write.mode("ignore").options(**CSV_OPTIONS).csv(path)


def path_exists(spark, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
