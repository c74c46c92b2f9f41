"""SQL fragments shared by the reference queries (DuckDB dialect) of the jobs.

Each job module keeps its own reference SQL as a constant beside its code; these pieces
state the current view and the scoring limits once.
"""

from __future__ import annotations

from lendscope.schema import APPLICANT_FIELDS

# Per application_id the delivered row with the latest loaded_at.
CURRENT_VIEW_SQL = """
SELECT * FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY loaded_at DESC) = 1
"""

# All 20 applicant fields present and every numeric inside its scoring limit.
VALID_PREDICATE_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in APPLICANT_FIELDS]
    + ["duration >= 1", "credit_amount > 0", "NOT isnan(credit_amount)",
       "installment_rate BETWEEN 1 AND 4", "residence_since BETWEEN 1 AND 4",
       "age BETWEEN 18 AND 100", "existing_credits >= 1", "num_dependents >= 0"])

AGE_GROUP_SQL = """CASE WHEN age > 0 AND age <= 25 THEN 'young'
     WHEN age > 25 AND age <= 35 THEN 'adult'
     WHEN age > 35 AND age <= 50 THEN 'middle'
     WHEN age > 50 AND age <= 100 THEN 'senior' END"""

CREDIT_PER_MONTH_SQL = """CASE WHEN isnan(credit_amount) THEN NULL
     ELSE credit_amount / CASE WHEN duration < 1 THEN 1 ELSE duration END END"""

TEST_PREDICTIONS_SQL = "SELECT * FROM holdout_predictions WHERE split = 'test'"
