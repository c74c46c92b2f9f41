"""Column roles of the applicant record and the limits a scorable applicant must meet."""

from __future__ import annotations

# The 20 applicant fields, in the order of the raw space-separated intake file.
APPLICANT_FIELDS = [
    "checking_account", "duration", "credit_history", "purpose", "credit_amount",
    "savings_account", "employment_since", "installment_rate", "personal_status",
    "other_debtors", "residence_since", "property", "age", "other_installments",
    "housing", "existing_credits", "job", "num_dependents", "telephone", "foreign_worker",
]

# Numeric applicant fields in file order; credit_amount is a double, the rest are ints.
NUMERIC_FIELDS = [
    "duration", "credit_amount", "installment_rate", "residence_since", "age",
    "existing_credits", "num_dependents",
]
INT_FIELDS = [c for c in NUMERIC_FIELDS if c != "credit_amount"]

# Coded (categorical) applicant fields in file order.
CODE_FIELDS = [c for c in APPLICANT_FIELDS if c not in NUMERIC_FIELDS]

TARGET = "target"
KEY = "application_id"

# Scaled inputs of both models: the seven numerics, then the derived monthly burden.
SCALED_FEATURES = NUMERIC_FIELDS + ["credit_per_month"]

# Ordered age bands: (label, lower bound exclusive, upper bound inclusive).
AGE_GROUPS = [("young", 0, 25), ("adult", 25, 35), ("middle", 35, 50), ("senior", 50, 100)]
AGE_GROUP_LEVELS = [g[0] for g in AGE_GROUPS]

# Scoring limits per numeric field: (rule description, lower bound, upper bound), inclusive;
# None means unbounded. credit_amount must be strictly positive and is handled apart.
RANGE_LIMITS = {
    "duration": (1, None),
    "installment_rate": (1, 4),
    "residence_since": (1, 4),
    "age": (18, 100),
    "existing_credits": (1, None),
    "num_dependents": (0, None),
}

# Metadata columns of a delivered application record, before the applicant fields.
RECORD_META = ["application_id", "branch_code", "channel", "applied_at", "loaded_at"]

DEFAULT_CUTOFF = "2024-01-01"

# Drift-test defaults: baseline size at which the distance tests take over, the
# distinct-value limit of the rank tests, and the verdict thresholds.
SMALL_BASELINE_ROWS = 1000
P_VALUE_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
DATASET_DRIFT_SHARE = 0.5
ALERT_SHARE = 0.3

POSITIVE_LABEL = "Bad Credit"
NEGATIVE_LABEL = "Good Credit"

# Machine epsilon of a double, used to clip probabilities in the log loss.
EPSILON = 2.220446049250313e-16
