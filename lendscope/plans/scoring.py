"""Jobs that apply the deployed scorecard and tree ensemble to current applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators.scorecard import LinearScorecard, scorecard_outputs, sigmoid
from lendscope.operators.trees import CompiledEnsemble, predict_margins, shap_long, with_probability
from lendscope.plans.common_sql import (
    AGE_GROUP_SQL, CREDIT_PER_MONTH_SQL, CURRENT_VIEW_SQL, VALID_PREDICATE_SQL,
)
from lendscope.schema import CODE_FIELDS, NUMERIC_FIELDS
from lendscope.session import cut_lineage, output_dir, source_key
from lendscope.sources.applications import current_applications, valid_applications
from lendscope.sources.models import load_terms, load_trees, resolve_model
from lendscope.sources.sinks import write_replace
from lendscope.sources.tables import read_table


def deployed_scorecard(spark: SparkSession, data_dir: str, model_id: str | None = None):
    model = resolve_model(spark, data_dir, "logistic", model_id)
    return model, LinearScorecard(load_terms(spark, data_dir, model.model_id))


def deployed_ensemble(spark: SparkSession, data_dir: str, model_id: str | None = None,
                      stage: str = "Production"):
    model = resolve_model(spark, data_dir, "boosted", model_id, stage)
    return model, CompiledEnsemble(load_trees(spark, data_dir, model.model_id), model.base_margin)


def feature_matrix(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """The scorecard's feature vector (term order, intercept left out) per valid application."""
    model, card = deployed_scorecard(spark, data_dir, model_id)
    apps = valid_applications(spark, data_dir)
    return apps.select("application_id", F.lit(model.model_id).alias("model_id"),
                       card.feature_array().alias("features"), "target")


def _long_terms(spark: SparkSession, data_dir: str, model_id: str | None, indicators: bool) -> DataFrame:
    model, card = deployed_scorecard(spark, data_dir, model_id)
    chosen = [t for t in card.features if card.is_indicator(t) == indicators]
    sub = LinearScorecard(chosen)
    apps = current_applications(spark, data_dir)
    return apps.select("application_id", F.inline(sub.term_structs(with_attribution=False)))


def one_hot_encode(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """One row per current application and indicator term: 1.0 on an exact code match."""
    return _long_terms(spark, data_dir, model_id, indicators=True)


def scaler_apply(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """One row per current application and numeric term: (x - center) / scale."""
    return _long_terms(spark, data_dir, model_id, indicators=False)


def predict_with_scorecard(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Margin, probability and class of every valid current application."""
    model, card = deployed_scorecard(spark, data_dir, model_id)
    apps = valid_applications(spark, data_dir)
    scored = apps.select("application_id", F.lit(model.model_id).alias("model_id"),
                         card.margin().alias("margin"))
    p = sigmoid(F.col("margin"))
    return scored.select("application_id", "model_id", "margin", p.alias("probability"),
                         F.when(p >= F.lit(model.threshold), 1).otherwise(0).alias("prediction"))


def score_applications(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Scorecard outputs of every valid current application, written to the scores table."""
    model, card = deployed_scorecard(spark, data_dir, model_id)
    apps = valid_applications(spark, data_dir)
    p = sigmoid(card.margin())
    scores = apps.select("application_id", F.lit(model.model_id).alias("model_id"),
                         *scorecard_outputs(p, model.threshold))
    path = output_dir(spark, "scores", source_key(data_dir))
    write_replace(scores, path, partition_by=["model_id"])
    return spark.read.parquet(path).where(F.col("model_id") == model.model_id).select(
        "application_id", "model_id", "risk_label", "probability_bad", "risk_score")


def linear_attributions(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Coefficient x term value per valid application and term, the intercept as base."""
    _, card = deployed_scorecard(spark, data_dir, model_id)
    return _attributions(valid_applications(spark, data_dir), card)


def _attributions(apps: DataFrame, card: LinearScorecard) -> DataFrame:
    return apps.select("application_id", F.inline(card.term_structs())).select(
        "application_id", "feature", F.col("value").alias("feature_value"), "attribution",
        F.lit(card.intercept).alias("base_value"))


def _importance(spark: SparkSession, data_dir: str, card: LinearScorecard) -> DataFrame:
    """Mean |attribution| per feature in one wide aggregate (no long table), then ranked."""
    apps = valid_applications(spark, data_dir)
    aggs = [F.avg(F.abs(F.lit(t.coefficient) * card.value(t))).alias(f"_i{k}")
            for k, t in enumerate(card.features)]
    wide = apps.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(t.feature).alias("feature"), F.col(f"_i{k}").alias("importance"))
                      for k, t in enumerate(card.features)])
    ranked = wide.select(F.inline(pairs)).where(F.col("importance").isNotNull())
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return ranked.withColumn("rank", F.row_number().over(w)).select("rank", "feature", "importance")


def shap_importance(spark: SparkSession, data_dir: str, model_id: str | None = None,
                    top: int = 15) -> DataFrame:
    """The ``top`` features by mean absolute attribution, ties by name."""
    _, card = deployed_scorecard(spark, data_dir, model_id)
    return _importance(spark, data_dir, card).where(F.col("rank") <= top)


def shap_summary(spark: SparkSession, data_dir: str, model_id: str | None = None,
                 top: int = 20) -> DataFrame:
    """Feature value against attribution for every valid application and top feature."""
    _, card = deployed_scorecard(spark, data_dir, model_id)
    kept = _importance(spark, data_dir, card).where(F.col("rank") <= top).select("feature", "rank")
    # ``kept`` holds at most ``top`` rows, so broadcasting it is safe.
    long = _attributions(valid_applications(spark, data_dir), card)
    return long.join(F.broadcast(kept), "feature").select(
        "application_id", "feature", "rank", "feature_value", "attribution")


def shap_waterfall(spark: SparkSession, data_dir: str, model_id: str | None = None,
                   application_ids: list[int] | None = None, steps: int = 15) -> DataFrame:
    """From base value to margin in ``steps`` rows: the largest |attributions|, then the rest.

    By default the valid applications with the highest and the lowest margin are traced.
    """
    _, card = deployed_scorecard(spark, data_dir, model_id)
    apps = valid_applications(spark, data_dir)
    if application_ids is None:
        m = F.col("margin")
        pick = apps.select("application_id", card.margin().alias("margin")).agg(
            F.min_by("application_id", F.struct(-m, F.col("application_id"))).alias("hi"),
            F.min_by("application_id", F.struct(m, F.col("application_id"))).alias("lo"))
        chosen = pick.select(F.explode(F.array_distinct(F.array("hi", "lo"))).alias("application_id"))
    else:
        chosen = spark.createDataFrame([(int(i),) for i in application_ids], "application_id bigint")
    # ``chosen`` holds a handful of ids, so broadcasting it is safe. Only their rows are attributed, and once.
    traced = apps.join(F.broadcast(chosen), "application_id")
    return waterfall_steps(cut_lineage(_attributions(traced, card)), steps)


def waterfall_steps(long: DataFrame, steps: int = 15) -> DataFrame:
    """Turn (application_id, feature, attribution, base_value) rows into waterfall steps."""
    w = Window.partitionBy("application_id").orderBy(F.abs("attribution").desc(), "feature")
    ranked = long.withColumn("_r", F.row_number().over(w))
    top = ranked.where(F.col("_r") < steps).select(
        "application_id", F.col("_r").alias("step"), "feature", "attribution", "base_value")
    rest = ranked.where(F.col("_r") >= steps).groupBy("application_id").agg(
        F.sum("attribution").alias("attribution"), F.first("base_value").alias("base_value"))
    bases = ranked.groupBy("application_id").agg(F.first("base_value").alias("base_value"))
    other = bases.join(rest.drop("base_value"), "application_id", "left").select(
        "application_id", F.lit(steps).alias("step"), F.lit("other features").alias("feature"),
        F.coalesce("attribution", F.lit(0.0)).alias("attribution"), "base_value")
    allsteps = top.unionByName(other)
    ws = Window.partitionBy("application_id").orderBy("step")
    before = F.coalesce(F.sum("attribution").over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    start = F.col("base_value") + before
    return allsteps.select("application_id", F.col("step").cast("int"), "feature", "attribution",
                           start.alias("start_value"), (start + F.col("attribution")).alias("end_value"))


def predict_with_trees(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Margin, probability and class of every current application under the ensemble."""
    model, ens = deployed_ensemble(spark, data_dir, model_id)
    apps = current_applications(spark, data_dir)
    scored = with_probability(predict_margins(apps, ens), model.threshold)
    return scored.select("application_id", F.lit(model.model_id).alias("model_id"), "margin",
                         "probability", "prediction")


def shap_values(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Exact path-dependent Shapley values (log-odds) per current application and used feature."""
    _, ens = deployed_ensemble(spark, data_dir, model_id)
    apps = current_applications(spark, data_dir)
    # The attribution is CPU-bound per row: spread it over every core of the cluster
    # instead of inheriting the (possibly coalesced) partitioning of the current view.
    spread = apps.repartition(2 * spark.sparkContext.defaultParallelism, "application_id")
    return shap_long(spread, ens)


def tree_importance(spark: SparkSession, data_dir: str, model_id: str | None = None,
                    top: int = 15) -> DataFrame:
    """Features of the deployed ensemble by normalised average split gain, top ``top``."""
    model = resolve_model(spark, data_dir, "boosted", model_id)
    nodes = (read_table(spark, data_dir, "tree_nodes").where(F.col("model_id") == model.model_id)
             .dropDuplicates(["tree_id", "node_id"]).where(F.col("feature").isNotNull()))
    per = nodes.groupBy("feature").agg(F.avg("gain").alias("avg_gain"), F.count("*").alias("splits"))
    total = per.agg(F.sum("avg_gain")).scalar()
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = per.select("feature", "splits", F.try_divide(F.col("avg_gain"), total).alias("importance"))
    return ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "rank", "feature", "splits", "importance")


# Reference SQL (DuckDB) of the scorecard jobs, over the tables registered as views.
def _term_value_sql() -> str:
    raw = " ".join(f"WHEN '{c}' THEN CAST(a.{c} AS VARCHAR)" for c in CODE_FIELDS)
    num = " ".join(f"WHEN '{c}' THEN CAST(a.{c} AS DOUBLE)" for c in NUMERIC_FIELDS if c != "credit_amount")
    age = AGE_GROUP_SQL.replace("age", "a.age")
    burden = CREDIT_PER_MONTH_SQL.replace("credit_amount", "a.credit_amount").replace("duration", "a.duration")
    return f"""CASE
  WHEN t.source_column IS NULL AND t.level IS NULL THEN 1.0
  WHEN t.level IS NOT NULL THEN
    CASE WHEN (CASE t.source_column WHEN 'age_group' THEN {age} {raw} END) = t.level THEN 1.0 ELSE 0.0 END
  ELSE ((CASE t.source_column WHEN 'credit_per_month' THEN {burden}
          WHEN 'credit_amount' THEN CASE WHEN isnan(a.credit_amount) THEN NULL ELSE a.credit_amount END
          {num} END) - t.center) / t.scale
END"""


_PRODUCTION_LOGISTIC = """(SELECT model_id, threshold FROM model_registry
  WHERE kind = 'logistic' AND stage = 'Production' ORDER BY registered_at DESC, version DESC LIMIT 1)"""

_SOURCES = ", ".join(f"('{c}')" for c in CODE_FIELDS + ["age_group"] + NUMERIC_FIELDS + ["credit_per_month"])

# Terms with a missing source column or level get them back from the feature name.
_SCORECARD_TERMS = f"""
WITH m AS {_PRODUCTION_LOGISTIC},
raw AS (SELECT DISTINCT t.* FROM model_terms t JOIN m USING (model_id)),
src(name) AS (VALUES {_SOURCES}),
guess AS (SELECT r.term_no, arg_max(s.name, length(s.name)) AS name FROM raw r JOIN src s
            ON r.feature = s.name OR starts_with(r.feature, s.name || '_') GROUP BY r.term_no),
terms AS (
  SELECT r.model_id, r.term_no, r.feature, r.center, r.scale, r.coefficient,
         CASE WHEN r.feature = 'intercept' THEN NULL ELSE coalesce(r.source_column, g.name) END AS source_column,
         CASE WHEN r.level IS NOT NULL THEN r.level
              WHEN r.feature <> 'intercept' AND r.feature <> coalesce(r.source_column, g.name)
                   AND coalesce(r.source_column, g.name) = g.name
              THEN substr(r.feature, length(g.name) + 2) END AS level
  FROM raw r LEFT JOIN guess g USING (term_no)),
apps AS (SELECT * FROM ({CURRENT_VIEW_SQL}) WHERE {VALID_PREDICATE_SQL}),
long AS (SELECT a.application_id, t.model_id, t.term_no, t.feature, t.coefficient, t.source_column,
                t.level, {_term_value_sql()} AS value
         FROM apps a CROSS JOIN terms t)
"""

PREDICT_WITH_SCORECARD_SQL = _SCORECARD_TERMS + """
SELECT application_id, model_id, sum(coefficient * value) AS margin,
       1 / (1 + exp(-sum(coefficient * value))) AS probability,
       CASE WHEN 1 / (1 + exp(-sum(coefficient * value))) >= (SELECT threshold FROM m) THEN 1 ELSE 0 END
         AS prediction
FROM long GROUP BY application_id, model_id
"""

SCORE_APPLICATIONS_SQL = f"""
WITH p AS ({PREDICT_WITH_SCORECARD_SQL})
SELECT application_id, model_id, CASE WHEN prediction = 1 THEN 'bad' ELSE 'good' END AS risk_label,
       round_even(probability, 4) AS probability_bad,
       CAST(round_even((1 - probability) * 1000, 0) AS INTEGER) AS risk_score
FROM p
"""

LINEAR_ATTRIBUTIONS_SQL = _SCORECARD_TERMS + """
SELECT application_id, feature, value AS feature_value, coefficient * value AS attribution,
       (SELECT sum(coefficient) FROM terms WHERE source_column IS NULL AND level IS NULL) AS base_value
FROM long WHERE NOT (source_column IS NULL AND level IS NULL)
"""

SHAP_IMPORTANCE_SQL = f"""
WITH a AS ({LINEAR_ATTRIBUTIONS_SQL}),
i AS (SELECT feature, avg(abs(attribution)) AS importance FROM a GROUP BY feature)
SELECT CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank, feature, importance
FROM i QUALIFY rank <= 15
"""
