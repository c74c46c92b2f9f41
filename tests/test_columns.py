import math

from pyspark.sql import functions as F

from lendscope.functions.columns import (
    age_group, credit_per_month, error_list, is_valid_applicant, recode_outcome, validation_rules,
)
from lendscope.operators.scorecard import scorecard_outputs
from lendscope.schema import APPLICANT_FIELDS


def test_recode_outcome(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "code int")
    assert [r[0] for r in df.select(recode_outcome("code")).collect()] == [0, 1, None]


def test_credit_per_month_edges(spark):
    df = spark.createDataFrame([(100.0, 0), (100.0, None), (100.0, 4), (float("nan"), 4),
                                (float("inf"), 2), (100.0, -3)], "credit_amount double, duration int")
    got = [r[0] for r in df.select(credit_per_month()).collect()]
    assert got[0] == 100.0 and got[1] is None and got[2] == 25.0 and got[3] is None
    assert math.isinf(got[4]) and got[4] > 0 and got[5] == 100.0


def test_age_group_right_closed(spark):
    ages = [0, 25, 26, 35, 36, 50, 51, 100, 101, None, -4]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(age_group()).collect()]
    assert got == [None, "young", "adult", "adult", "middle", "middle", "senior", "senior", None, None, None]


def _base_row():
    """An applicant made up for the tests."""
    return dict(checking_account="A14", duration=9, credit_history="A31", purpose="A49",
                credit_amount=7440.0, savings_account="A63", employment_since="A75", installment_rate=4,
                personal_status="A91", other_debtors="A102", residence_since=1, property="A124", age=29,
                other_installments="A142", housing="A153", existing_credits=3, job="A174",
                num_dependents=2, telephone="A191", foreign_worker="A202")


SCHEMA = ", ".join(f"{c} {'double' if c == 'credit_amount' else 'int' if c in ('duration', 'installment_rate', 'residence_since', 'age', 'existing_credits', 'num_dependents') else 'string'}" for c in APPLICANT_FIELDS)


def test_validation_limits(spark):
    rows = []
    for age in (17, 18, 100, 101):
        r = _base_row(); r["age"] = age; rows.append(r)
    for amount in (0.0, float("nan")):
        r = _base_row(); r["credit_amount"] = amount; rows.append(r)
    r = _base_row(); r["job"] = None; rows.append(r)
    df = spark.createDataFrame([tuple(r[c] for c in APPLICANT_FIELDS) for r in rows], SCHEMA)
    got = [(r.age, r.v, r.e) for r in df.select("age", is_valid_applicant().alias("v"),
                                                  error_list(validation_rules()).alias("e")).collect()]
    assert [v for _, v, _ in got] == [False, True, True, False, False, False, False]
    assert got[0][2] == ["age:range"] and got[4][2] == ["credit_amount:range"]
    assert got[6][2] == ["job:missing"]


def test_scorecard_rounding_and_labels(spark):
    ps = [0.0, 0.0625, 0.1875, 0.49996, 0.5, 1.0]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = df.select(*scorecard_outputs(F.col("p"), 0.5)).collect()
    assert [r.risk_score for r in got] == [1000, 938, 812, 500, 500, 0]
    assert got[3].risk_label == "good" and got[3].probability_bad == 0.5
    assert got[4].risk_label == "bad"
