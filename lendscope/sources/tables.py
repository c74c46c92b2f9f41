"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.sources.sinks import CSV_OPTIONS

#: Stands for an empty string while a CSV is read; a private-use character, which texts don't hold.
_EMPTY = "\uE000"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headed CSV that ``write_csv_once`` wrote, with the column types it had.

    A header that names other columns or a value that doesn't fit its type is an error.
    """
    table = (spark.read.schema(schema).options(**CSV_OPTIONS, enforceSchema="false", mode="FAILFAST",
                                               emptyValue=_EMPTY).csv(path))
    # Left alone, the reader takes empty strings, though quoted, for nulls.
    return table.select(*[F.when(F.col(name) == _EMPTY, "").otherwise(F.col(name)).alias(name)
                          if kind == "string" else F.col(name) for name, kind in table.dtypes])
