"""Column expressions shared by the jobs: derived features, finiteness and validation rules.

Everything here returns a ``Column`` so that it compiles into the caller's projection and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.schema import AGE_GROUPS, APPLICANT_FIELDS, NUMERIC_FIELDS, RANGE_LIMITS


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_time(text: str) -> Column:
    """The moment that an ISO date or time names, in UTC unless it names a zone itself."""
    moment = datetime.fromisoformat(text)
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def utc_month(moment: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(_c(moment)) / 86_400_000_000).cast("int")
    return F.to_date(F.trunc(F.date_from_unix_date(days), "month"))


def credit_per_month(amount: str | Column = "credit_amount",
                     duration: str | Column = "duration") -> Column:
    """Amount over duration, durations below one month counted as one.

    A null duration or a null or NaN amount gives null; an infinite amount stays infinite.
    ``greatest`` is not used because it skips nulls.
    """
    a, d = _c(amount).cast("double"), _c(duration)
    denom = F.when(d < 1, F.lit(1.0)).otherwise(d.cast("double"))
    return F.when(F.isnan(a), F.lit(None).cast("double")).otherwise(a / denom)


def age_group(age: str | Column = "age") -> Column:
    """Right-closed age bands young (0,25], adult (25,35], middle (35,50], senior (50,100]."""
    a = _c(age)
    expr = None
    for label, low, high in AGE_GROUPS:
        cond = (a > low) & (a <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def recode_outcome(code: str | Column) -> Column:
    """Raw outcome code 1 (good) -> 0, 2 (bad) -> 1, anything else -> null."""
    c = _c(code)
    return F.when(c == 1, F.lit(0)).when(c == 2, F.lit(1)).otherwise(F.lit(None)).cast("int")


def is_finite(col: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _c(col).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(col: str | Column) -> Column:
    """The value as a double, or null when it is null, NaN or infinite."""
    c = _c(col).cast("double")
    return F.when(is_finite(c), c)


def nan_to_null(col: str | Column) -> Column:
    """Doubles with NaN replaced by null (NaN compares above every number in Spark)."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def range_violation(field: str, col: str | Column | None = None) -> Column:
    """True when a non-null numeric field breaks its scoring limit; null input gives False."""
    c = _c(col if col is not None else field)
    if field == "credit_amount":
        broken = F.isnan(c) | (c <= 0)
    else:
        low, high = RANGE_LIMITS[field]
        broken = F.lit(False)
        if low is not None:
            broken = broken | (c < low)
        if high is not None:
            broken = broken | (c > high)
    return F.coalesce(broken, F.lit(False))


def validation_rules(prefix: str = "") -> list[tuple[str, Column]]:
    """The 27 rules in field order: ``<field>:missing`` for all 20, ``<field>:range`` for numerics.

    Each rule comes with a boolean Column that is true when the rule is broken.
    """
    rules: list[tuple[str, Column]] = []
    for field in APPLICANT_FIELDS:
        rules.append((f"{field}:missing", F.col(prefix + field).isNull()))
    for field in NUMERIC_FIELDS:
        rules.append((f"{field}:range", range_violation(field, F.col(prefix + field))))
    return rules


def errors_by_field() -> Column:
    """Names of the broken rules, field by field in the order of the raw file."""
    rules = dict(validation_rules())
    names = [f"{field}:{kind}" for field in APPLICANT_FIELDS for kind in ("missing", "range")]
    return error_list([(name, rules[name]) for name in names if name in rules])


def error_list(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules, in the order given."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))


def is_valid_applicant(prefix: str = "") -> Column:
    """All 20 fields present and every numeric within its scoring limit."""
    cond = F.lit(True)
    for _, broken in validation_rules(prefix):
        cond = cond & ~broken
    return cond
