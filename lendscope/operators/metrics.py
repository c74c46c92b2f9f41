"""Evaluation of scored rows: counts, exact ROC-AUC, curves, reports and champion choice.

Every operator takes a predictions DataFrame with a 0/1 ``target`` and a ``probability``
and a list of grouping columns (run, model, fold, branch ...), so many models are evaluated
in one job. Class 1 (bad) is the positive class. Scores are first collapsed to one row per
(group, distinct score), so ties never split and the later ordered work is bounded by the
number of distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.ordered import running_totals
from lendscope.schema import EPSILON, NEGATIVE_LABEL, POSITIVE_LABEL


def _ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def predicted_class(prob: str | Column = "probability", threshold: float | Column = 0.5) -> Column:
    """1 when the probability is at or above the threshold (MLlib's own rule uses >).

    The threshold may be a column, where every row has its own model's.
    """
    p = F.col(prob) if isinstance(prob, str) else prob
    return F.when(p >= F.lit(threshold), 1).otherwise(0)


def confusion_counts(preds: DataFrame, group_cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn per group from one aggregation."""
    y = F.col("target")
    pred = predicted_class("probability", threshold)
    return preds.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
    )


def confusion_matrix(preds: DataFrame, group_cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Four cells per group, actual by predicted, empty cells as 0."""
    counts = confusion_counts(preds, group_cols, threshold)
    cells = F.array(
        F.struct(F.lit("Good").alias("actual"), F.lit("Good").alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit("Good").alias("actual"), F.lit("Bad").alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit("Bad").alias("actual"), F.lit("Good").alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit("Bad").alias("actual"), F.lit("Bad").alias("predicted"), F.col("tp").alias("count")),
    )
    return counts.select(*group_cols, F.inline(cells))


def precision_recall_f1(preds: DataFrame, group_cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Class-1 precision, recall and F1 with the four counts; 0 on a zero denominator."""
    c = confusion_counts(preds, group_cols, threshold)
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (c.withColumn("precision", p).withColumn("recall", r)
            .withColumn("f1", _f1(F.col("precision"), F.col("recall"))))


def clipped_log_loss_term(y: Column, p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(EPSILON)), F.lit(1.0 - EPSILON))
    return -(y * F.ln(q)) - (1 - y) * F.ln(1 - q)


def log_loss(preds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    term = clipped_log_loss_term(F.col("target").cast("double"), F.col("probability"))
    return preds.groupBy(*group_cols).agg(F.count("*").alias("n"), F.avg(term).alias("log_loss"))


def score_counts(preds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per (group, distinct probability) with its positive and negative counts."""
    y = F.col("target")
    return preds.groupBy(*group_cols, "probability").agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def roc_auc(preds: DataFrame, group_cols: Sequence[str], *, max_groups: int | None = None,
            buckets: int = 256) -> DataFrame:
    """Exact ROC-AUC per group: share of (bad, good) pairs ranked right, ties counting half.

    AUC = sum over scores s of pos(s) * (negatives below s + neg(s) / 2) / (P * N); the
    negatives below each score come from ``running_totals``. Null when a class is absent.
    """
    counts = score_counts(preds, group_cols)
    rt = running_totals(counts, group_cols, "probability", ["neg"], buckets=buckets,
                        max_groups=max_groups)
    won = F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0)
    agg = rt.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(won).alias("_won"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_won") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*group_cols, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      auc.alias("roc_auc"))


def approx_roc_auc(preds: DataFrame, group_cols: Sequence[str], bins: int = 1 << 16) -> DataFrame:
    """ROC-AUC from a fixed-width score histogram: no sort of rows, every row counted.

    Scores are placed into ``bins`` equal-width bins between each group's minimum and
    maximum (a broadcast table of two numbers per group); pairs within one bin count half.
    The error is at most half the share of (bad, good) pairs that share a bin but differ
    in score, so with 65,536 bins scores rounded to four places are exact.
    """
    y = F.col("target")
    ranges = preds.groupBy(*group_cols).agg(
        F.min("probability").alias("_lo"), F.max("probability").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = preds.join(ranges, list(group_cols)).withColumn(
        "_bin", F.when(width == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("probability") - F.col("_lo")) / width), F.lit(bins - 1))
        ).cast("int"))
    hist = binned.groupBy(*group_cols, "_bin").agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    w = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = hist.withColumn("_neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = below.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") / 2.0)).alias("_won"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_won") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*group_cols, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      auc.alias("roc_auc"))


def roc_curve(preds: DataFrame, group_cols: Sequence[str], *, max_groups: int | None = None) -> DataFrame:
    """ROC points per distinct threshold, descending, with redundant interior points dropped.

    Stepping down from score s to the next lower score adds that score's counts to the
    false and true positives, so an interior point lies exactly midway between its
    neighbours when its (neg, pos) counts equal those of the next lower score. The first
    and last candidates stay, and (+inf, 0, 0) is point 0.
    """
    g = list(group_cols)
    counts = score_counts(preds, g)
    rt = running_totals(counts, g, "probability", ["neg", "pos"], neighbours=True,
                        max_groups=max_groups)
    fps = F.col("total_neg") - F.col("cum_neg") + F.col("neg")
    tps = F.col("total_pos") - F.col("cum_pos") + F.col("pos")
    interior = F.col("prev_probability").isNotNull() & F.col("next_probability").isNotNull()
    redundant = interior & (F.col("prev_neg") == F.col("neg")) & (F.col("prev_pos") == F.col("pos"))
    kept = rt.where(~redundant).select(
        *g, "probability", fps.alias("fps"), tps.alias("tps"),
        F.col("total_neg").alias("N"), F.col("total_pos").alias("P"), F.lit(1).alias("one"))
    ranked = running_totals(kept, g, "probability", ["one"], max_groups=max_groups)
    point_no = (F.col("total_one") - F.col("cum_one") + 1).cast("int")

    def rate(num: Column, den: Column) -> Column:
        return F.when(den == 0, F.lit(float("nan"))).otherwise(num / den.cast("double"))

    points = ranked.select(*g, point_no.alias("point_no"), F.col("probability").alias("threshold"),
                           rate(F.col("fps"), F.col("N")).alias("fpr"),
                           rate(F.col("tps"), F.col("P")).alias("tpr"))
    first = (preds.groupBy(*g).agg(F.count_if(F.col("target") == 0).alias("N"),
                                   F.count_if(F.col("target") == 1).alias("P"))
             .select(*g, F.lit(0).alias("point_no"), F.lit(float("inf")).alias("threshold"),
                     rate(F.lit(0), F.col("N")).alias("fpr"), rate(F.lit(0), F.col("P")).alias("tpr")))
    return first.unionByName(points)


def pr_curve(preds: DataFrame, group_cols: Sequence[str], *, max_groups: int | None = None) -> DataFrame:
    """Precision and recall at every distinct threshold, plus the closing point (null, 1, 0)."""
    g = list(group_cols)
    counts = score_counts(preds, g)
    rt = running_totals(counts, g, "probability", ["neg", "pos"], max_groups=max_groups)
    tp = F.col("total_pos") - F.col("cum_pos") + F.col("pos")
    fp = F.col("total_neg") - F.col("cum_neg") + F.col("neg")
    recall = F.when(F.col("total_pos") == 0, F.lit(1.0)).otherwise(tp / F.col("total_pos").cast("double"))
    points = rt.select(*g, F.col("probability").alias("threshold"),
                       (tp / (tp + fp).cast("double")).alias("precision"), recall.alias("recall"))
    closing = preds.select(*g).distinct().select(
        *g, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"))
    return points.unionByName(closing)


def classification_report(preds: DataFrame, group_cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    c = confusion_counts(preds, group_cols, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def wavg(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, n)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row(NEGATIVE_LABEL, p0, r0, f1_0, s0),
        row(POSITIVE_LABEL, p1, r1, f1_1, s1),
        row("accuracy", none, none, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    )
    return c.select(*group_cols, F.inline(rows))


def model_metrics(preds: DataFrame, group_cols: Sequence[str], threshold: float | Column = 0.5,
                  max_groups: int | None = None) -> DataFrame:
    """The five logged metrics per group: roc_auc, f1, precision, recall, log_loss."""
    g = list(group_cols)
    y = F.col("target")
    pred = predicted_class("probability", threshold)
    term = clipped_log_loss_term(y.cast("double"), F.col("probability"))
    counts = preds.groupBy(*g).agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.avg(term).alias("log_loss"))
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    scored = counts.select(*g, p.alias("precision"), r.alias("recall"), "log_loss")
    auc = roc_auc(preds, g, max_groups=max_groups).select(*g, "roc_auc")
    return (auc.join(scored, g)
            .select(*g, "roc_auc", _f1(F.col("precision"), F.col("recall")).alias("f1"),
                    "precision", "recall", "log_loss"))


def select_champion(aucs: DataFrame, run_col: str = "run_id", model_col: str = "model_name",
                    preferred: str = "logistic_regression") -> DataFrame:
    """Flag one champion per run: highest AUC; ties to ``preferred``, then by name."""
    w = Window.partitionBy(run_col).orderBy(
        F.col("roc_auc").desc_nulls_last(),
        F.when(F.col(model_col) == preferred, 0).otherwise(1),
        F.col(model_col))
    return aucs.withColumn("is_champion", F.row_number().over(w) == 1)


def extreme_rows(preds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Highest- and lowest-probability row per group; smaller prediction_id wins ties."""
    payload = F.struct("prediction_id", "application_id", "probability")
    p, pid = F.col("probability"), F.col("prediction_id")
    agg = preds.groupBy(*group_cols).agg(
        F.min_by(payload, F.struct(-p, pid)).alias("highest"),
        F.min_by(payload, F.struct(p, pid)).alias("lowest"))
    rows = F.array(
        F.struct(F.lit("highest").alias("extreme"), F.col("highest").alias("r")),
        F.struct(F.lit("lowest").alias("extreme"), F.col("lowest").alias("r")))
    return agg.select(*group_cols, F.inline(rows)).select(
        *group_cols, "extreme", "r.prediction_id", "r.application_id", "r.probability")
