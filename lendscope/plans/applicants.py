"""Applicant-level jobs: derived features, validation, exploration, fitted transforms, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import (
    age_group, credit_per_month, errors_by_field, finite_or_null, validation_rules,
)
from lendscope.operators import splits
from lendscope.operators.encoding import scaling_statistics
from lendscope.plans.common_sql import (
    AGE_GROUP_SQL, CURRENT_VIEW_SQL, VALID_PREDICATE_SQL,
)
from lendscope.plans.common_sql import CREDIT_PER_MONTH_SQL as CREDIT_BURDEN_SQL
from lendscope.schema import (
    AGE_GROUP_LEVELS, APPLICANT_FIELDS, CODE_FIELDS, DEFAULT_CUTOFF, SCALED_FEATURES, TARGET,
)
from lendscope.session import output_dir, source_key
from lendscope.sources.applications import (
    current_applications, labelled_valid, load_applications, training_rows,
)
from lendscope.sources.sinks import write_replace


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed age band of every current application."""
    apps = current_applications(spark, data_dir)
    return apps.select("application_id", "age", age_group().alias("age_group"))


def credit_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly credit burden of every current application (durations below 1 count as 1)."""
    apps = current_applications(spark, data_dir)
    return apps.select("application_id", "credit_amount", "duration",
                       credit_per_month().alias("credit_per_month"))


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current application with ``valid`` and the list of rules it breaks.

    Valid rows go to the table ``clean`` and the others, with their errors, to ``rejects``,
    both below the output folder; a rerun replaces them.
    """
    checked = current_applications(spark, data_dir).select(
        "application_id", *APPLICANT_FIELDS, TARGET, errors_by_field().alias("errors"))
    root = output_dir(spark, "validation", source_key(data_dir))
    write_replace(checked.where(F.size("errors") == 0).drop("errors"), f"{root}/clean")
    write_replace(checked.where(F.size("errors") > 0), f"{root}/rejects")
    clean = spark.read.parquet(f"{root}/clean").select(
        "application_id", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("errors"))
    rejects = spark.read.parquet(f"{root}/rejects").select(
        "application_id", F.lit(False).alias("valid"), "errors")
    return clean.unionByName(rejects)


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications breaking each of the 27 rules, zero counts included, in one pass."""
    apps = current_applications(spark, data_dir)
    rules = validation_rules()
    wide = apps.agg(F.count("*").alias("_n"),
                    *[F.count_if(broken).alias(f"_r{i}") for i, (_, broken) in enumerate(rules)])
    cells = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations"))
                      for i, (name, _) in enumerate(rules)])
    return wide.select("_n", F.inline(cells)).select(
        "rule", F.col("violations").cast("long"),
        F.coalesce(F.try_divide(F.col("violations").cast("double"), F.col("_n")), F.lit(0.0))
        .alias("share"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad counts among labelled current applications, with shares."""
    labelled = current_applications(spark, data_dir).where(F.col("target").isNotNull())
    counts = labelled.groupBy("target").agg(F.count("*").alias("count"))
    # The window runs over the aggregated result: at most one row per class.
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return counts.select(F.col("target").cast("int"), "count", share.alias("share"))


def class_weights(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Balanced weights n / (2 count) and the tree weight neg/pos of the training rows."""
    rows = training_rows(spark, data_dir, cutoff)
    counts = rows.groupBy("target").agg(F.count("*").alias("count"))
    whole = Window.partitionBy()
    n = F.sum("count").over(whole)
    neg = F.sum(F.when(F.col("target") == 0, F.col("count"))).over(whole)
    pos = F.sum(F.when(F.col("target") == 1, F.col("count"))).over(whole)
    tree = F.when(F.col("target") == 0, F.lit(1.0)).otherwise(F.try_divide(neg.cast("double"), pos))
    return counts.select(F.col("target").cast("int"), "count",
                         (n / (2.0 * F.col("count"))).alias("balanced_weight"), tree.alias("tree_weight"))


def table_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Row and column counts of the delivered table and its first rows by (id, loaded_at)."""
    apps = load_applications(spark, data_dir)
    total = apps.select(F.count("*")).scalar()
    head = apps.orderBy("application_id", "loaded_at").limit(rows)
    # ``head`` holds at most ``rows`` rows, so this window is tiny.
    ranked = head.withColumn("row_rank", F.row_number().over(
        Window.partitionBy().orderBy("application_id", "loaded_at")))
    return ranked.select(total.alias("row_count"), F.lit(len(apps.columns)).alias("column_count"),
                         F.col("row_rank").cast("int"), *apps.columns)


def class_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of credit amount and age per class, over each class's range."""
    labelled = current_applications(spark, data_dir).where(F.col("target").isNotNull())
    items = [F.struct(F.lit(f).alias("feature"), finite_or_null(f).alias("x"))
             for f in ("credit_amount", "age")]
    long = labelled.select(F.col("target").cast("int").alias("target"), F.inline(F.array(*items))) \
        .where(F.col("x").isNotNull())
    ranges = long.groupBy("feature", "target").agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    lo = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    ranges = ranges.select("feature", "target", lo.alias("lo"), hi.alias("hi"))

    def edge(i):
        return F.col("lo") + (F.col("hi") - F.col("lo")) * i / bins

    # ``ranges`` has one row per feature and class (at most four rows).
    binned = long.join(F.broadcast(ranges), ["feature", "target"])
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins)
                               + 1, F.lit(1)), F.lit(bins)).cast("int")
    binned = binned.withColumn("_g", guess)
    fixed = (F.when((F.col("_g") > 1) & (F.col("x") < edge(F.col("_g") - 1)), F.col("_g") - 1)
             .when((F.col("_g") < bins) & (F.col("x") >= edge(F.col("_g"))), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = binned.groupBy("feature", "target", fixed.alias("bin")).agg(F.count("*").alias("count"))
    grid = ranges.select("feature", "target", "lo", "hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    high = F.when(F.col("bin") == bins, F.col("hi")).otherwise(edge(F.col("bin")))
    return grid.join(counts, ["feature", "target", "bin"], "left").select(
        "feature", "target", F.col("bin").cast("int"), edge(F.col("bin") - 1).alias("bin_low"),
        high.alias("bin_high"), F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def scaler_fit(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Mean and population deviation (1.0 when 0) of the eight scaled features, one pass.

    An infinite amount counts as the largest finite one.
    """
    return scaling_statistics(training_rows(spark, data_dir, cutoff)).drop("low", "high")


def one_hot_levels(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Levels of the 13 code columns (code-point order) and the four fixed age groups."""
    rows = training_rows(spark, data_dir, cutoff)
    items = [F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in CODE_FIELDS]
    levels = rows.select(F.inline(F.array(*items))).where(F.col("level").isNotNull()).distinct()
    # One partition per code column, holding only its distinct levels.
    rank = F.row_number().over(Window.partitionBy("column").orderBy("level"))
    codes = levels.select("column", "level", rank.alias("level_rank"))
    ages = spark.createDataFrame([("age_group", lvl, i + 1) for i, lvl in enumerate(AGE_GROUP_LEVELS)],
                                 "column string, level string, level_rank int")
    return codes.unionByName(ages).select(
        "column", "level", F.col("level_rank").cast("int"), (F.col("level_rank") == 1).alias("dropped"),
        F.concat_ws("_", "column", "level").alias("feature"))


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of valid labelled current applications, class shares kept."""
    rows = labelled_valid(current_applications(spark, data_dir)).select("application_id", "target")
    return splits.stratified_split(rows, test_share=test_share, seed=seed).select(
        "application_id", "target", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                     cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Five shuffled stratified folds of the training rows."""
    rows = training_rows(spark, data_dir, cutoff).select("application_id", "target")
    return splits.stratified_folds(rows, k=k, seed=seed).select("application_id", "target", "fold")


# Reference SQL (DuckDB) of the applicant jobs, over the tables registered as views.
_CURRENT = f"({CURRENT_VIEW_SQL})"
_TRAINING = (f"(SELECT * FROM {_CURRENT} WHERE target IS NOT NULL AND {VALID_PREDICATE_SQL} "
             f"AND applied_at < TIMESTAMPTZ '{DEFAULT_CUTOFF} 00:00:00+00')")

AGE_GROUPS_SQL = f"SELECT application_id, age, {AGE_GROUP_SQL} AS age_group FROM {_CURRENT}"

CREDIT_PER_MONTH_SQL = (f"SELECT application_id, credit_amount, duration, "
                        f"{CREDIT_BURDEN_SQL} AS credit_per_month FROM {_CURRENT}")

CLASS_DISTRIBUTION_SQL = f"""
SELECT target, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM {_CURRENT} WHERE target IS NOT NULL GROUP BY target
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT target, count(*) AS count FROM {_TRAINING} GROUP BY target)
SELECT target, count, sum(count) OVER () / (2.0 * count) AS balanced_weight,
       CASE WHEN target = 0 THEN 1.0
            ELSE (sum(count) FILTER (WHERE target = 0) OVER ()) / (sum(count) FILTER (WHERE target = 1) OVER ())
       END AS tree_weight
FROM c
"""

SCALER_FIT_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f}' AS feature, count(*) AS n, avg(y) AS mean, "
    f"CASE WHEN stddev_pop(y) = 0 THEN 1.0 ELSE stddev_pop(y) END AS scale "
    f"FROM (SELECT CASE WHEN isinf(x) THEN max(x) FILTER (WHERE isfinite(x)) OVER () ELSE x END AS y "
    f"FROM (SELECT CAST({CREDIT_BURDEN_SQL if f == 'credit_per_month' else f} AS DOUBLE) AS x FROM {_TRAINING}))"
    for i, f in enumerate(SCALED_FEATURES))

_RULES = ([(f"{c}:missing", f"{c} IS NULL") for c in APPLICANT_FIELDS]
          + [("duration:range", "duration < 1"),
             ("credit_amount:range", "(credit_amount <= 0 OR isnan(credit_amount))"),
             ("installment_rate:range", "installment_rate NOT BETWEEN 1 AND 4"),
             ("residence_since:range", "residence_since NOT BETWEEN 1 AND 4"),
             ("age:range", "age NOT BETWEEN 18 AND 100"),
             ("existing_credits:range", "existing_credits < 1"),
             ("num_dependents:range", "num_dependents < 0")])

RULE_VIOLATION_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS violations, "
    f"count(*) FILTER (WHERE coalesce({cond}, false)) / count(*) AS share FROM {_CURRENT}"
    for name, cond in _RULES)

TABLE_PREVIEW_SQL = """
SELECT (SELECT count(*) FROM loan_applications) AS row_count, 26 AS column_count,
       CAST(row_number() OVER (ORDER BY application_id, loaded_at) AS INTEGER) AS row_rank, *
FROM (SELECT * FROM loan_applications ORDER BY application_id, loaded_at LIMIT 5)
"""
