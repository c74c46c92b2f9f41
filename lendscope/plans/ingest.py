"""Intake jobs: parse delivered raw files and keep a curated table of current applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import metrics
from lendscope.operators.scorecard import sigmoid
from lendscope.operators.trees import predict_margins
from lendscope.plans.scoring import deployed_ensemble, deployed_scorecard
from lendscope.session import cut_lineage, output_dir, source_key
from lendscope.sources.applications import labelled_valid, latest_versions
from lendscope.sources.intake import parse_lines
from lendscope.sources.sinks import path_exists, write_append, write_csv_once, write_replace
from lendscope.sources.tables import read_csv, read_table


def recoded_csv_path(spark: SparkSession, data_dir: str) -> str:
    """Where ``ingest_credit_file`` writes the recoded table of a data folder as CSV."""
    return output_dir(spark, "intake", source_key(data_dir), "recoded_csv")


def ingest_credit_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the intake lines into the 21 named columns, quarantine the rest, write once.

    Rejected lines go to the quarantine table with file, line and reason; the recoded
    table is written as CSV with a header only if it does not exist yet.
    """
    lines = read_table(spark, data_dir, "credit_file_lines")
    parsed, rejects = parse_lines(lines)
    root = output_dir(spark, "intake", source_key(data_dir))
    write_replace(rejects, f"{root}/quarantine")
    write_replace(parsed, f"{root}/parsed")
    table = spark.read.parquet(f"{root}/parsed")
    write_csv_once(table, recoded_csv_path(spark, data_dir))
    return table


def validate_on_credit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well both Production models predict the outcomes recorded in the credit files, by intake month.

    The files are recoded, written as CSV and scored as read back from it. Applicants count if their outcome is
    known and they are within the scoring limits. Both models score the same rows in one pass, each
    cut at its own threshold. The month stands in the file's path; files without one form a group of
    their own, with a null month.
    """
    schema = ingest_credit_file(spark, data_dir).schema
    files = read_csv(spark, recoded_csv_path(spark, data_dir), schema)
    month = F.regexp_extract("file_name", r"^intake/(\d{4}-\d{2})", 1)
    applicants = labelled_valid(files).withColumn("_month", month)
    linear, card = deployed_scorecard(spark, data_dir)
    boosted, trees = deployed_ensemble(spark, data_dir)
    # The metrics read the scores several times, so they are stored.
    both = cut_lineage(predict_margins(applicants.withColumn("_linear", card.margin()), trees,
                                       ["_month", "target", "_linear"]))
    models = F.array(*[F.struct(F.lit(m.model_id).alias("model_id"), F.lit(m.threshold).alias("_threshold"),
                                sigmoid(F.col(margin)).alias("probability"))
                       for m, margin in ((linear, "_linear"), (boosted, "margin"))])
    scores = both.select("_month", "target", F.inline(models))
    group = ["_month", "model_id"]
    quality = metrics.model_metrics(scores, group, F.col("_threshold"))
    sizes = scores.groupBy(*group).agg(F.count("*").alias("n"), F.avg("target").alias("bad_rate"))
    return sizes.join(quality, group).select(
        F.when(F.col("_month") != "", F.col("_month")).alias("intake_month"), "model_id", "n", "bad_rate", "roc_auc",
        "f1", "precision", "recall", "log_loss")


def upsert_applications(spark: SparkSession, curated_path: str, updates: DataFrame,
                        version_col: str = "loaded_at", increment: str | None = None) -> DataFrame:
    """Merge newly loaded records into the curated table: one current row per application.

    The latest ``version_col`` wins. The merged snapshot is written to a new version
    folder and read back, so readers of the previous version are never disturbed; the
    curated table's folder holds ``v=<n>`` versions and the highest finished one is current.
    A run that stopped halfway leaves an unfinished version, which the next run replaces;
    merging the same records again changes nothing. Finished increments are remembered by their name, and one
    that is named again isn't read.
    """
    current, version = read_curated(spark, curated_path)
    log = f"{curated_path.rstrip('/')}/increments"
    if increment is not None and current is not None and path_exists(spark, log):
        if not spark.read.parquet(log).where(F.col("increment") == increment).isEmpty():
            return current
    merged = updates if current is None else current.unionByName(updates)
    latest = latest_versions(merged, version=version_col)
    target = f"{curated_path.rstrip('/')}/v={version + 1:06d}"
    latest.write.mode("overwrite").parquet(target)
    if increment is not None:
        write_append(spark.createDataFrame([(increment, version + 1)], "increment string, version int"), log)
    return spark.read.parquet(target)


def read_curated(spark: SparkSession, curated_path: str) -> tuple[DataFrame | None, int]:
    """The newest version of a curated table and its number (None, 0 when there is none)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(curated_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None, 0
    versions = [int(s.getPath().getName()[2:]) for s in fs.listStatus(path)
                if s.isDirectory() and s.getPath().getName().startswith("v=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    if not versions:
        return None, 0
    newest = max(versions)
    return spark.read.parquet(f"{curated_path.rstrip('/')}/v={newest:06d}"), newest
