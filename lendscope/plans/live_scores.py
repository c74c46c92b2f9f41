"""Jobs on the scores that deployed models gave in production: drift, realised quality, agreement with the models,
true default rates and equal treatment.

Months are UTC calendar months of scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import age_group, is_valid_applicant, nan_to_null, utc_month
from lendscope.functions.pvalues import kolmogorov_p
from lendscope.operators import metrics
from lendscope.operators.calibration import apply_curves, fit_curves
from lendscope.operators.drift import cdf_distances
from lendscope.operators.scorecard import sigmoid
from lendscope.operators.trees import compare_margins
from lendscope.plans.scoring import deployed_ensemble, deployed_scorecard
from lendscope.schema import APPLICANT_FIELDS, DISTANCE_THRESHOLD, P_VALUE_THRESHOLD, SMALL_BASELINE_ROWS
from lendscope.session import output_dir, source_key
from lendscope.sources.applications import current_applications, load_applications
from lendscope.sources.models import registry
from lendscope.sources.sinks import write_whole
from lendscope.sources.tables import read_table

GROUP = ["model_id", "month"]
#: Name of a model of each kind in the held-out predictions.
HOLDOUT_NAMES = {"logistic": "logistic_regression", "boosted": "boosted_trees"}


def _live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live scores with their month; failed ones have a null ``probability``."""
    return read_table(spark, data_dir, "live_scores").select(
        "score_id", "application_id", "model_id", "scored_at", utc_month("scored_at").alias("month"),
        nan_to_null(F.col("probability")).alias("probability"))


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_id, probability, target) of every registered model's held-out test scores."""
    name = F.create_map(*[F.lit(x) for pair in HOLDOUT_NAMES.items() for x in pair])[F.col("kind")]
    models = registry(spark, data_dir).select("model_id", "run_id", name.alias("model_name"))
    test = read_table(spark, data_dir, "holdout_predictions").where(
        (F.col("split") == "test") & ~F.isnan("probability"))
    return test.join(F.broadcast(models), ["run_id", "model_name"]).select("model_id", "probability", "target")


def monitor_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each month's live scores have drifted from the model's held-out test scores.

    Models with at most 1,000 held-out scores get a Kolmogorov-Smirnov test, others the Wasserstein
    distance over the held-out scores' deviation. Both come from counts per distinct score,
    so only these are repeated for each month. The report and its alerts, one for each drifted model
    and month, are written below a folder of this source; a rerun replaces them.
    """
    live, holdout = _live(spark, data_dir), _holdout(spark, data_dir)
    p = F.col("probability")
    thresholds = registry(spark, data_dir).select("model_id", "threshold")
    months = live.join(F.broadcast(thresholds), "model_id", "left").groupBy(*GROUP).agg(
        F.count(p).alias("n_scored"), F.count_if(p.isNull()).alias("n_failed"),
        F.avg(p).alias("mean_probability"),
        F.avg((p >= F.col("threshold")).cast("double")).alias("bad_share"))
    baseline = holdout.groupBy("model_id").agg(
        F.count("*").alias("baseline_n"), F.avg(p).alias("baseline_mean"), F.stddev_pop(p).alias("_std"))

    before = holdout.groupBy("model_id", "probability").agg(F.count("*").alias("b"))
    now = live.where(p.isNotNull()).groupBy(*GROUP, "probability").agg(F.count("*").alias("c"))
    counts = (before.join(now.select(*GROUP).distinct(), "model_id").withColumn("c", F.lit(0))
              .unionByName(now.withColumn("b", F.lit(0)))
              .groupBy(*GROUP, "probability").agg(F.sum("b").alias("b"), F.sum("c").alias("c")))
    distances = cdf_distances(counts, GROUP, "probability")

    n, m = F.col("baseline_n").cast("double"), F.col("n_scored").cast("double")
    ks = F.col("method") == "ks"
    p_value = F.when(ks, kolmogorov_p(F.col("ks_d") * F.sqrt(n * m / (n + m))))
    report = (
        months.join(baseline, "model_id", "left").join(distances, GROUP, "left")
        .withColumn("baseline_n", F.coalesce("baseline_n", F.lit(0)))
        .withColumn("method", F.when((F.col("baseline_n") > 0) & (F.col("n_scored") > 0), F.when(
            F.col("baseline_n") <= SMALL_BASELINE_ROWS, "ks").otherwise("wasserstein")))
        .withColumn("statistic", F.when(ks, F.col("ks_d")).when(
            F.col("method").isNotNull(), F.col("w_distance") / F.greatest("_std", F.lit(0.001))))
        .withColumn("p_value", p_value)
        .withColumn("drifted", F.when(ks, F.col("p_value") <= P_VALUE_THRESHOLD)
                    .otherwise(F.col("statistic") >= DISTANCE_THRESHOLD))
        .select(*GROUP, "n_scored", "n_failed", "mean_probability", "bad_share", "baseline_n",
                "baseline_mean", "method", "statistic", "p_value", "drifted"))
    root = output_dir(spark, "live_score_drift", source_key(data_dir))
    write_whole(report, f"{root}/report")
    written = spark.read.parquet(f"{root}/report")
    write_whole(written.where("drifted").select(*GROUP, "method", "statistic", "p_value"), f"{root}/alerts")
    return written


def _last_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's last score of each application, with the month it was given."""
    newest = F.struct("scored_at", "score_id")
    return _live(spark, data_dir).where(F.col("probability").isNotNull()).groupBy("application_id", "model_id").agg(
        F.max_by("probability", newest).alias("probability"), F.max_by("month", newest).alias("month"))


def backtest_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of live scores against the outcomes that became known later.

    A model's last score of an application counts, in the month it was given. Months without a
    known outcome stay, with null measures. Classes are cut at the model's own threshold,
    0.5 for models that aren't registered.
    """
    outcomes = current_applications(spark, data_dir).select("application_id", "target")
    thresholds = registry(spark, data_dir).select("model_id", "threshold")
    scores = _last_scores(spark, data_dir).join(outcomes, "application_id", "left").join(F.broadcast(thresholds), "model_id", "left")
    known = scores.where(F.col("target").isNotNull())
    quality = metrics.model_metrics(known, GROUP, F.coalesce("threshold", F.lit(0.5)))
    y = F.col("target")
    months = scores.groupBy(*GROUP).agg(
        F.count("*").alias("n_scored"), F.count(y).alias("n_known"),
        F.avg(F.when(y.isNotNull(), F.col("probability"))).alias("mean_probability"),
        F.avg(y).alias("bad_rate"))
    return months.join(quality, GROUP, "left").select(
        *GROUP, "n_scored", "n_known", "mean_probability", "bad_rate", "roc_auc", "precision",
        "recall", "f1", "log_loss")


def _data_of_its_time(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Scores with the application's version loaded last by then, or else the first one; ``_found`` if there is any."""
    loaded = F.unix_micros("loaded_at")
    known = F.col("loaded_at") <= F.col("scored_at")
    order = F.struct(known.alias("known"), F.when(known, loaded).otherwise(-loaded).alias("at"))
    fields = records.select("application_id", "loaded_at", *APPLICANT_FIELDS)
    kept = [c for c in scores.columns if c != "score_id"]
    best = scores.join(fields, "application_id", "left").groupBy("score_id").agg(
        *[F.first(c).alias(c) for c in kept], F.max_by(F.struct(*APPLICANT_FIELDS), order).alias("_fields"),
        F.count("loaded_at").alias("_versions"))
    return best.select("score_id", *kept, (F.col("_versions") > 0).alias("_found"), "_fields.*")


def reconcile_live_scores(spark: SparkSession, data_dir: str, tolerance: float = 1e-4) -> DataFrame:
    """How far the scores given in production depart from what their models give the applicant data of that time.

    A score has no expected value if its model or application isn't known, or if a scorecard meets an applicant
    outside its limits. All models are applied in one pass. Scores that differ by more than ``tolerance`` are
    written with both probabilities below a folder of this source; a rerun replaces them.
    """
    scores = _live(spark, data_dir).where(F.col("probability").isNotNull())
    applicants = _data_of_its_time(scores, load_applications(spark, data_dir))
    models = registry(spark, data_dir).select("model_id", "kind", "threshold").collect()
    cards = {f"_card{i}": m for i, m in enumerate(models) if m["kind"] == "logistic"}
    trees = {f"_trees{i}": m for i, m in enumerate(models) if m["kind"] == "boosted"}
    for name, m in cards.items():
        _, card = deployed_scorecard(spark, data_dir, m["model_id"])
        applicants = applicants.withColumn(name, F.when(is_valid_applicant(), card.margin()))
    ensembles = {name: deployed_ensemble(spark, data_dir, m["model_id"])[1] for name, m in trees.items()}
    margins = compare_margins(applicants, ensembles, ["score_id", "_found", *GROUP, "probability", *cards])
    own, threshold = F.lit(None).cast("double"), F.lit(None).cast("double")
    for name, m in {**cards, **{f"{name}_margin": m for name, m in trees.items()}}.items():
        mine = F.col("model_id") == m["model_id"]
        own, threshold = F.when(mine, F.col(name)).otherwise(own), F.when(mine, m["threshold"]).otherwise(threshold)
    root = output_dir(spark, "reconciled_scores", source_key(data_dir))
    write_whole(margins.select("score_id", *GROUP, "probability", nan_to_null(F.when(F.col("_found"), sigmoid(own)))
                               .alias("expected"), threshold.alias("threshold")), f"{root}/all")
    checked = spark.read.parquet(f"{root}/all")
    p, expected, cut = F.col("probability"), F.col("expected"), F.col("threshold")
    differs = F.abs(p - expected) > tolerance
    write_whole(checked.where(differs), f"{root}/different")
    return checked.groupBy(*GROUP).agg(
        F.count("*").alias("n_scored"), F.count(expected).alias("n_recomputed"), F.count_if(differs).alias("n_different"),
        F.avg(p - expected).alias("mean_difference"), F.avg(F.abs(p - expected)).alias("mean_abs_difference"),
        F.count_if((p >= cut) != (expected >= cut)).alias("n_label_changed"))


def calibrate_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every production score with the default rate that such scores had among held-out applicants.

    Training weighs defaults up, so raw probabilities are too high. Each model's calibration curve is fitted on its
    held-out test scores and saved below a folder of this source; a rerun replaces it. Failed scores and
    those of models without held-out scores have a null ``calibrated``.
    """
    path = output_dir(spark, "calibration_curves", source_key(data_dir))
    write_whole(fit_curves(_holdout(spark, data_dir), "model_id", "probability", "target"), path)
    live = read_table(spark, data_dir, "live_scores").select("score_id", "application_id", "model_id", "probability")
    return apply_curves(live, spark.read.parquet(path), "model_id", "probability")


#: Values of the audited codes; anything else is in the group "other".
AUDITED_CODES = {"personal_status": ["A91", "A92", "A93", "A94"], "foreign_worker": ["A201", "A202"]}


def audit_fair_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals and errors of each registered model by age group, personal status and foreign-worker status.

    A model's last score of an application counts. ``impact_ratio`` compares a group's approval rate with
    the highest among the groups of the same attribute; "other" (unknown values, missing
    applications) takes no part in that. Every application is in one group of each attribute.
    """
    groups = {"age_group": age_group()}
    for name, codes in AUDITED_CODES.items():
        code = F.upper(F.trim(name))
        groups[name] = F.when(code.isin(codes), code)
    people = current_applications(spark, data_dir).select(
        "application_id", "target", *[F.coalesce(g, F.lit("other")).alias(name) for name, g in groups.items()])
    thresholds = registry(spark, data_dir).select("model_id", "threshold")
    scores = _last_scores(spark, data_dir).join(F.broadcast(thresholds), "model_id").join(people, "application_id", "left")
    approved = (F.col("probability") < F.col("threshold")).cast("double")
    memberships = F.array(*[F.struct(F.lit(name).alias("attribute"), F.coalesce(name, F.lit("other")).alias(
        "applicant_group")) for name in groups])
    key = ["model_id", "attribute", "applicant_group"]
    rates = scores.select("model_id", "target", approved.alias("approved"), F.inline(memberships)).groupBy(*key).agg(
        F.count("*").alias("n_scored"), F.avg("approved").alias("approval_rate"), F.count("target").alias("n_known"),
        *[F.avg(F.when(F.col("target") == y, F.col("approved"))).alias(f"{name}_approval_rate")
          for y, name in enumerate(("good", "bad"))])
    rate = F.when(F.col("applicant_group") != "other", F.col("approval_rate"))
    highest = F.max(rate).over(Window.partitionBy("model_id", "attribute"))
    return rates.select(*key, "n_scored", "approval_rate", F.try_divide(rate, highest).alias("impact_ratio"), "n_known",
                        "good_approval_rate", "bad_approval_rate")
