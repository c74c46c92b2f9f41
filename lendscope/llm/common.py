"""Expressions and readers that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Everything that is not a digit, a lower-case ASCII letter or a non-ASCII character.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Every row as often as its column ``times`` says, without that column.

    Repeats come in runs, so no row holds a long array.
    """
    run = F.lit(1 << 16).cast("bigint")
    one = F.lit(1).cast("bigint")
    last = F.least(F.col("_from") + run - 1, F.col(times))
    return (rows.withColumn("_from", F.explode(F.sequence(one, F.col(times), run)))
            .withColumn("_at", F.explode(F.sequence(F.col("_from"), last))).drop("_from", "_at", times))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Lower-cased words of a text; null and empty texts have none.

    Splitting at the separators is several times faster than extracting every match.
    """
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS)
    return F.filter(parts, lambda w: w != "")
