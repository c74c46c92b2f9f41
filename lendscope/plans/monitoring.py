"""Drift monitoring jobs: the current period (or each month of it) against the training baseline.

Sides come from the current view (latest version per application): the baseline is
applied_at before the cutoff, the current side from it. Columns are the 20 applicant
fields and target; int and double columns (target included) are numeric.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import utc_month
from lendscope.operators import drift
from lendscope.operators.drift import WINDOW
from lendscope.operators.scorecard import source_value
from lendscope.schema import CODE_FIELDS, DEFAULT_CUTOFF, NUMERIC_FIELDS, TARGET
from lendscope.session import cut_lineage, output_dir, source_key, store_rows
from lendscope.sources.applications import current_applications, valid_applications, with_side
from lendscope.sources.sinks import write_append, write_whole

DRIFT_NUMERIC = NUMERIC_FIELDS + [TARGET]
DRIFT_CATEGORICAL = list(CODE_FIELDS)
DRIFT_COLUMNS = DRIFT_NUMERIC + DRIFT_CATEGORICAL


def sides(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    current = with_side(current_applications(spark, data_dir), cutoff)
    return current.where(F.col("side") == "baseline"), current.where(F.col("side") == "current")


def _report(spark, data_dir, cutoff=DEFAULT_CUTOFF, num=DRIFT_NUMERIC, cat=DRIFT_CATEGORICAL,
            overrides=None) -> DataFrame:
    base, cur = sides(spark, data_dir, cutoff)
    return drift.drift_report(base, cur, num, cat, overrides=overrides)


def drift_method(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                 overrides: dict[str, str] | None = None) -> DataFrame:
    """Each column's default test from its type, distinct values and the baseline size."""
    return _report(spark, data_dir, cutoff, overrides=overrides).select(
        "column_name", "column_type", "n_distinct", "baseline_rows", "method", "threshold")


def drift_ks(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of the seven numeric applicant fields."""
    r = _report(spark, data_dir, cutoff, num=NUMERIC_FIELDS, cat=[])
    return r.select("column_name", F.col("ks_statistic").alias("statistic"),
                    F.col("ks_p").alias("p_value"),
                    F.coalesce(F.col("ks_p") <= 0.05, F.lit(False)).alias("drifted"))


def drift_chi_square(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Chi-square test of every column's current level counts against scaled baseline counts."""
    r = _report(spark, data_dir, cutoff)
    return r.select("column_name", F.col("chi_statistic").alias("statistic"),
                    F.col("chi_degrees").alias("degrees"), F.col("chi_p").alias("p_value"),
                    F.coalesce(F.col("chi_p") < 0.05, F.lit(False)).alias("drifted"))


def drift_z_test(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Two-proportion z-test for the columns holding at most two distinct values."""
    r = _report(spark, data_dir, cutoff).where(F.col("n_distinct") <= 2)
    return r.select("column_name", F.col("z_statistic").alias("statistic"),
                    F.col("z_p").alias("p_value"),
                    F.coalesce(F.col("z_p") < 0.05, F.lit(False)).alias("drifted"))


def drift_wasserstein(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Wasserstein distance of the numeric fields, over the baseline's population deviation."""
    r = _report(spark, data_dir, cutoff, num=NUMERIC_FIELDS, cat=[])
    return r.select("column_name", F.col("w_distance").alias("distance"),
                    F.col("w_statistic").alias("statistic"),
                    F.coalesce(F.col("w_statistic") >= 0.1, F.lit(False)).alias("drifted"))


def drift_jensen_shannon(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Jensen-Shannon distance (natural log) between level shares of every column."""
    r = _report(spark, data_dir, cutoff)
    return r.select("column_name", F.col("js_statistic").alias("statistic"),
                    F.coalesce(F.col("js_statistic") >= 0.1, F.lit(False)).alias("drifted"))


REPORT_COLUMNS = ["column_name", "column_type", "method", "statistic", "p_value", "threshold", "drifted"]


def drift_report(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                 overrides: dict[str, str] | None = None) -> DataFrame:
    """Per column: type, chosen test, statistic, p-value, threshold and verdict."""
    return _report(spark, data_dir, cutoff, overrides=overrides).select(*REPORT_COLUMNS)


def target_drift(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The default drift test on the outcome, with the bad share and label counts per side.

    Only applications with a known outcome count.
    """
    base, cur = (side.where(F.col(TARGET).isNotNull()) for side in sides(spark, data_dir, cutoff))
    y = F.col(TARGET).cast("double")
    shares = [side.agg(F.count("*").alias(f"{name}_n"), F.avg(y).alias(f"{name}_bad_share"))
              for name, side in (("baseline", base), ("current", cur))]
    cells = [shares[i].select(c).scalar().alias(c)
             for c in ("n", "bad_share") for i, c in enumerate((f"baseline_{c}", f"current_{c}"))]
    report = drift.drift_report(base, cur, [TARGET], [])
    return report.select(*cells, "method", F.abs("statistic").alias("statistic"), "p_value", "drifted")


def drift_summary(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Drifted count and share of the report's columns, and the dataset drift flag."""
    s = drift.summarise(_report(spark, data_dir, cutoff), len(DRIFT_COLUMNS))
    return s.select("drifted_features", "total_features", "drift_share", "dataset_drift_detected")


def drift_alert(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One alert row when more than 30% of columns drift or dataset drift is flagged.

    The alert is appended to the alerts table of the output folder.
    """
    s = drift.summarise(_report(spark, data_dir, cutoff), len(DRIFT_COLUMNS))
    alerts = s.where("alert").select("drifted_features", "total_features", "drift_share",
                                     "dataset_drift_detected", drift.alert_message().alias("message"))
    # A summary is a single row, so the alert (zero or one row) is brought to the driver
    # once and both written and returned from there instead of recomputing the report.
    rows = alerts.collect()
    found = spark.createDataFrame(rows, alerts.schema)
    write_append(found.withColumn("raised_at", F.lit(_stamp())), output_dir(spark, "alerts"))
    return found


def _stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def run_drift_check(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per-column report, data-quality profiles of both sides, summary and alert in one run.

    Writes the report and profiles under a time-stamped run folder, appends the summary
    to the results log and, when alerting, an alert row.
    """
    from lendscope.plans import profiling

    run_id = _stamp()
    report = _report(spark, data_dir, cutoff).cache()
    root = output_dir(spark, "drift_runs")
    write_append(report.select(*REPORT_COLUMNS).withColumn("run_id", F.lit(run_id)),
                 f"{root}/reports", ["run_id"])
    write_append(profiling.dataset_profile(spark, data_dir, cutoff).withColumn("run_id", F.lit(run_id)),
                 f"{root}/profiles", ["run_id"])
    summary = drift.summarise(report, len(DRIFT_COLUMNS))
    message = F.when(F.col("alert"), drift.alert_message())
    result = summary.select("drifted_features", "total_features", "drift_share",
                            "dataset_drift_detected", "alert", message.alias("message"))
    write_append(result.withColumn("run_id", F.lit(run_id)), f"{root}/summaries")
    report.unpersist()
    written = spark.read.parquet(f"{root}/summaries").where(F.col("run_id") == run_id).drop("run_id")
    alerts = written.where("alert").select("drifted_features", "total_features", "drift_share",
                                           "dataset_drift_detected", "message")
    write_append(alerts.withColumn("raised_at", F.lit(run_id)), output_dir(spark, "alerts"))
    return written


def monitor_drift_monthly(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The drift check for every calendar month of the current period, in one job.

    The per-column reports, the summaries and the alerting months are written below a folder
    of this source and cutoff, and a rerun replaces all of them.
    """
    base, cur = sides(spark, data_dir, cutoff)
    cur = cur.withColumn("month", utc_month("applied_at"))
    report = drift.drift_report(base, cur, DRIFT_NUMERIC, DRIFT_CATEGORICAL, window_col="month",
                                max_windows=None).cache()
    rows = cur.groupBy("month").agg(F.count("*").alias("current_rows"))
    summary = drift.summarise(report, len(DRIFT_COLUMNS)).withColumnRenamed(WINDOW, "month")
    result = summary.join(rows, "month").select(
        "month", "current_rows", "drifted_features", "total_features", "drift_share",
        "dataset_drift_detected", "alert")
    root = output_dir(spark, "drift_monthly", source_key(f"{data_dir}|{cutoff}"))
    write_whole(report.withColumnRenamed(WINDOW, "month").select("month", *REPORT_COLUMNS),
                f"{root}/reports")
    write_whole(result, f"{root}/summaries")
    report.unpersist()
    written = spark.read.parquet(f"{root}/summaries").select(
        "month", "current_rows", "drifted_features", "total_features", "drift_share",
        "dataset_drift_detected", "alert")
    write_whole(written.where("alert").withColumn("message", drift.alert_message()),
                f"{root}/alerts")
    return written


def encoded_drift_report(spark: SparkSession, data_dir: str, model_id: str | None = None,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Drift of every encoded feature of the deployed scorecard, tested column by column."""
    from lendscope.plans.scoring import deployed_scorecard

    _, card = deployed_scorecard(spark, data_dir, model_id)
    # Each source column's values are counted first; its terms follow from these counts, so no row is encoded.
    terms = [(t.source_column, t.feature, t.level, t.center, t.scale) for t in card.features]
    terms.append((TARGET, "__target__", None, 0.0, 1.0))
    texts = sorted({source for source, _, level, *_ in terms if level is not None})
    numbers = sorted({source for source, _, level, *_ in terms if level is None})
    apps = store_rows(with_side(valid_applications(spark, data_dir), cutoff).select(
        "side", *[source_value(source).alias(source) for source in sorted({*texts, *numbers})]))
    values = cut_lineage(drift.value_counts(apps, numbers, texts, ["side"]))
    known = spark.createDataFrame(terms, "source string, feature string, level string, center double, scale double")
    is_number = F.col("level").isNull()
    encoded = F.when(is_number, F.try_divide(F.col("num") - F.col("center"), F.col("scale"))).otherwise(
        F.when(F.col("str") == F.col("level"), 1.0).otherwise(0.0))
    same = (F.col("column_name") == F.col("source")) & (is_number == (F.col("column_type") == "num"))
    counts = (values.join(F.broadcast(known), same)
              .select("side", F.col("feature").alias("column_name"), F.lit("num").alias("column_type"),
                      encoded.alias("num"), F.lit(None).cast("string").alias("str"), "k")
              .where(F.col("num").isNotNull()).groupBy("side", *drift.VALUE).agg(F.sum("k").alias("k")))
    base, cur = F.col("side") == "baseline", F.col("side") == "current"
    r = drift.report_of_counts(
        counts.where(base).drop("side"), apps.where(base).count(),
        counts.where(cur).drop("side").withColumn(WINDOW, F.lit(0)),
        apps.where(cur).select(F.lit(0).alias(WINDOW)).distinct(), [feature for _, feature, *_ in terms])
    r = r.withColumn("column_name", F.when(F.col("column_name") == "__target__", TARGET)
                     .otherwise(F.col("column_name")))
    share = r.agg(F.avg(F.col("drifted").cast("double"))).scalar()
    return r.select("column_name", "method", "statistic", "p_value", "threshold", "drifted",
                    share.alias("share_drifted"))
