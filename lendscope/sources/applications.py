"""The loan-application table: delivered versions, the current view, sides and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import is_valid_applicant, utc_time
from lendscope.schema import DEFAULT_CUTOFF, KEY
from lendscope.sources.tables import read_table

TABLE = "loan_applications"


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record, re-deliveries and later versions included."""
    return read_table(spark, data_dir, TABLE)


def latest_versions(records: DataFrame, key: str = KEY, version: str = "loaded_at") -> DataFrame:
    """One row per key: the version with the largest ``version`` value.

    An aggregation (``max_by``), so map-side partial aggregation collapses re-deliveries
    that share a partition before the shuffle on the key. Rows equal in key and version
    are identical copies, so the choice among them does not matter. Every column is an
    aggregate of its own: those that a job doesn't use are neither read nor shuffled, and
    numbers alone are aggregated by hashing, without a sort.
    """
    return records.groupBy(key).agg(
        *[F.max_by(c, version).alias(c) for c in records.columns if c != key])


def latest_rows(records: DataFrame, key: str = KEY, version: str = "loaded_at") -> DataFrame:
    """The rows of ``latest_versions``, for jobs that use most columns.

    Each row is one value of a single aggregate. That is faster than an aggregate for each column where texts are
    among them, but columns that aren't used are shuffled too.
    """
    others = [c for c in records.columns if c != key]
    newest = records.groupBy(key).agg(F.max_by(F.struct(*others), version).alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def current_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application_id the row with the latest loaded_at."""
    return latest_versions(load_applications(spark, data_dir))


def with_side(df: DataFrame, cutoff: str = DEFAULT_CUTOFF, col: str = "applied_at") -> DataFrame:
    """Add ``side``: 'baseline' before the cutoff, 'current' from it."""
    return df.withColumn(
        "side", F.when(F.col(col) < utc_time(cutoff), "baseline").otherwise("current"))


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows whose 20 applicant fields are all present and within the scoring limits."""
    return df.where(is_valid_applicant())


def valid_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current applications. The check reads all applicant fields, so whole rows are aggregated."""
    return valid_rows(latest_rows(load_applications(spark, data_dir)))


def labelled_valid(df: DataFrame) -> DataFrame:
    return valid_rows(df).where(F.col("target").isNotNull())


def training_rows(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Valid labelled current applications made before the cutoff."""
    current = latest_rows(load_applications(spark, data_dir))
    return labelled_valid(current).where(F.col("applied_at") < utc_time(cutoff))
