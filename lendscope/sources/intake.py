"""Raw intake files: 21 space-separated fields per line, no header, outcome coded 1/2."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.columns import recode_outcome
from lendscope.schema import APPLICANT_FIELDS, INT_FIELDS, NUMERIC_FIELDS

RAW_FIELDS = APPLICANT_FIELDS + ["outcome"]
INTEGER_TEXT = r"^-?[0-9]+$"


def read_raw_text(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered intake files as (file_name, line_no, line), blank lines kept.

    Each file is read whole (intake files are small) so that line numbers are exact;
    the files themselves are spread over the cluster.
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("file_name"), F.col("content").cast("string").alias("_text"))
    pieces = files.select("file_name", F.posexplode(F.split("_text", "\n")).alias("_pos", "line"),
                          F.size(F.split("_text", "\n")).alias("_n"))
    last_empty = (F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")
    return pieces.where(~last_empty).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def raw_schema() -> T.StructType:
    """The 21-field positional schema of an intake line."""
    fields = []
    for name in RAW_FIELDS:
        if name == "credit_amount":
            fields.append(T.StructField(name, T.DoubleType()))
        elif name in INT_FIELDS or name == "outcome":
            fields.append(T.StructField(name, T.IntegerType()))
        else:
            fields.append(T.StructField(name, T.StringType()))
    return T.StructType(fields)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (file_name, line_no, line) rows into parsed applicants and rejects with a reason.

    A line is stripped of surrounding white space and split at runs of spaces or tabs. It
    parses with exactly 21 fields whose numeric positions hold decimal integers. Rows that
    repeat (file_name, line_no) are one line, since a re-sent file repeats its lines.
    """
    once = lines.dropDuplicates(["file_name", "line_no"])
    stripped = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    tokens = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"[ \t]+"))
    staged = once.select("file_name", "line_no", tokens.alias("_t"))
    n = F.size("_t")
    positions = {name: i for i, name in enumerate(RAW_FIELDS)}
    numeric_ok = F.lit(True)
    bad_field = F.lit(None).cast("string")
    for name in reversed(NUMERIC_FIELDS):
        ok = F.element_at("_t", positions[name] + 1).rlike(INTEGER_TEXT)
        numeric_ok = numeric_ok & ok
        bad_field = F.when(~ok, F.lit(name)).otherwise(bad_field)
    reason = (F.when(n == 0, F.lit("blank line"))
              .when(n != 21, F.format_string("expected 21 fields, found %d", n))
              .when(~numeric_ok, F.concat(F.lit("not an integer: "), bad_field)))
    checked = staged.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull())
    cols = []
    for name in APPLICANT_FIELDS:
        tok = F.element_at("_t", positions[name] + 1)
        if name == "credit_amount":
            cols.append(tok.cast("double").alias(name))
        elif name in INT_FIELDS:
            cols.append(tok.try_cast("int").alias(name))
        else:
            cols.append(tok.alias(name))
    outcome = F.element_at("_t", 21).try_cast("int")
    parsed = good.select("file_name", F.col("line_no").cast("int"), *cols,
                         recode_outcome(outcome).alias("target"))
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("int"), "reason")
    return parsed, rejects
