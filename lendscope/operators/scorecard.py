"""Scoring with deployed models, compiled into Spark column expressions.

A logistic scorecard becomes one arithmetic expression over the applicant columns, so
scoring is a single projection with no shuffle and no Python worker, on batches and
streams alike. Tree features are prepared here too; the trees themselves are walked in
``lendscope.operators.trees``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.columns import age_group, credit_per_month, nan_to_null
from lendscope.schema import CODE_FIELDS, NUMERIC_FIELDS
from lendscope.sources.models import Term

ENCODED_SOURCES = CODE_FIELDS + ["age_group"]


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def scorecard_outputs(p: Column, threshold: float = 0.5) -> list[Column]:
    """risk_label ('bad' at or above the threshold), probability_bad and risk_score.

    Both roundings are half-to-even (``bround``): 812.5 gives 812. Label and score use
    the unrounded probability.
    """
    return [
        F.when(p >= F.lit(threshold), "bad").otherwise("good").alias("risk_label"),
        F.bround(p, 4).alias("probability_bad"),
        F.bround((F.lit(1.0) - p) * 1000, 0).cast("int").alias("risk_score"),
    ]


def source_value(source: str) -> Column:
    """The raw input of a term: an applicant column or a derived feature."""
    if source == "credit_per_month":
        return credit_per_month()
    if source == "age_group":
        return age_group()
    if source == "credit_amount":
        return nan_to_null(F.col("credit_amount"))
    return F.col(source)


class LinearScorecard:
    """A deployed logistic scorecard: intercept, scaled numeric terms and indicator terms."""

    def __init__(self, terms: list[Term]):
        self.terms = sorted((normalise_term(t) for t in terms), key=lambda t: t.term_no)
        self.intercept = sum(t.coefficient for t in self.terms if self.is_intercept(t))
        self.features = [t for t in self.terms if not self.is_intercept(t)]

    @staticmethod
    def is_intercept(t: Term) -> bool:
        return t.feature == "intercept" or (t.source_column is None and t.level is None)

    @staticmethod
    def is_indicator(t: Term) -> bool:
        return t.level is not None

    def value(self, t: Term) -> Column:
        """Term value: 1 for the intercept, (x - center) / scale, or a 1/0 exact match."""
        if self.is_intercept(t):
            return F.lit(1.0)
        x = source_value(t.source_column)
        if self.is_indicator(t):
            return F.when(x == F.lit(t.level), F.lit(1.0)).otherwise(F.lit(0.0))
        return F.try_divide(x.cast("double") - F.lit(t.center), F.lit(t.scale))

    def margin(self) -> Column:
        """Sum of coefficient x value over all terms, the intercept included.

        A term that cannot be valued (a numeric term without centre or scale) adds
        nothing, as a SQL ``sum`` skips nulls.
        """
        expr = F.lit(self.intercept)
        for t in self.features:
            expr = expr + F.coalesce(F.lit(t.coefficient) * self.value(t), F.lit(0.0))
        return expr

    def feature_array(self) -> Column:
        return F.array(*[self.value(t) for t in self.features])

    def term_structs(self, with_attribution: bool = True) -> Column:
        """Array of (term_no, feature, value[, attribution]) for ``inline``."""
        items = []
        for t in self.features:
            v = self.value(t)
            fields = [F.lit(t.term_no).alias("term_no"), F.lit(t.feature).alias("feature"),
                      v.alias("value")]
            if with_attribution:
                fields.append((F.lit(t.coefficient) * v).alias("attribution"))
            items.append(F.struct(*fields))
        return F.array(*items)


def normalise_term(t: Term) -> Term:
    """Fill a term's missing source column or level from its feature name.

    Numeric terms are named after their source column and indicators ``<column>_<level>``,
    so either field can be recovered when a row lacks it.
    """
    if t.feature == "intercept" or (t.source_column is None and t.level is None
                                    and t.center is None and t.scale is None):
        return t
    try:
        src, level = split_feature(t.feature)
    except ValueError:
        return t
    source = t.source_column or src
    if t.level is None and level is not None and source == src:
        return Term(t.term_no, t.feature, source, level, t.center, t.scale, t.coefficient)
    return Term(t.term_no, t.feature, source, t.level, t.center, t.scale, t.coefficient)


def split_feature(name: str) -> tuple[str, str | None]:
    """Map a tree feature name to (source column, level); level is None for numerics."""
    if name in NUMERIC_FIELDS or name == "credit_per_month":
        return name, None
    for src in sorted(ENCODED_SOURCES, key=len, reverse=True):
        if name.startswith(src + "_"):
            return src, name[len(src) + 1:]
    raise ValueError(f"unknown tree feature {name!r}")


def tree_feature_value(name: str) -> Column:
    """Value a tree compares: numerics as stored (NaN as null), indicators as 1/0."""
    src, level = split_feature(name)
    if level is None:
        if src == "credit_per_month":
            return credit_per_month()
        c = F.col(src).cast("double")
        return nan_to_null(c)
    return F.when(source_value(src) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
