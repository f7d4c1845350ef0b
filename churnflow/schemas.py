"""Column names, types and rule sets of the retention tables.

Gold names are canonical. The raw training file, scoring requests and
bronze each use their own dialect; the maps below translate them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze / silver columns in table order, with their Spark types.
BRONZE_FIELDS = [
    ("customer_id", T.LongType()),
    ("age", T.LongType()),
    ("gender", T.StringType()),
    ("tenure", T.LongType()),
    ("usage_frequency", T.LongType()),
    ("support_calls", T.LongType()),
    ("payment_delay", T.LongType()),
    ("subscription_type", T.StringType()),
    ("contract_length", T.StringType()),
    ("total_spend", T.FloatType()),
    ("last_interaction", T.LongType()),
    ("churn", T.LongType()),
    ("ingest_date", T.DateType()),
    ("created_at", T.TimestampType()),
]
BRONZE_SOURCE_FIELDS = [("src_partition", T.IntegerType()), ("src_offset", T.LongType())]
BRONZE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in BRONZE_FIELDS + BRONZE_SOURCE_FIELDS])
QUARANTINE_SCHEMA = ("topic string, msg_partition int, msg_offset bigint, msg_key string, "
                     "msg_value string, reason string")
EVENT_FIELDS = [n for n, _ in BRONZE_FIELDS]
BRONZE_COLUMNS = [n for n, _ in BRONZE_FIELDS + BRONZE_SOURCE_FIELDS]

# The ten model inputs under canonical (gold) names, in model order.
FEATURES = [
    "age", "gender", "tenure_months", "usage_frequency", "support_calls",
    "payment_delay_days", "subscription_type", "contract_length",
    "total_spend", "last_interaction_days",
]
CATEGORICAL_FEATURES = ["gender", "subscription_type", "contract_length"]
NUMERIC_FEATURES = [f for f in FEATURES if f not in CATEGORICAL_FEATURES]
LABEL = "churned"

# Raw training file (and bronze) names -> canonical names.
RAW_TO_CANONICAL = {
    "tenure": "tenure_months",
    "payment_delay": "payment_delay_days",
    "last_interaction": "last_interaction_days",
    "churn": "churned",
}

# Scoring request names paired with canonical names, in request order.
REQUEST_TO_CANONICAL = [
    ("Age", "age"),
    ("Tenure", "tenure_months"),
    ("Usage_Frequency", "usage_frequency"),
    ("Support_Calls", "support_calls"),
    ("Payment_Delay", "payment_delay_days"),
    ("Total_Spend", "total_spend"),
    ("Last_Interaction", "last_interaction_days"),
    ("Gender", "gender"),
    ("Subscription_Type", "subscription_type"),
    ("Contract_Length", "contract_length"),
]

# Feature views of the online store, over the customer_id key.
FEATURE_VIEWS = {
    "customer_demographics": ["age", "gender", "tenure_months", "subscription_type", "contract_length"],
    "customer_behavior": ["usage_frequency", "support_calls", "payment_delay_days", "total_spend",
                          "last_interaction_days"],
    "churn_target": ["churned"],
}

GOLD_COLUMNS = [
    "customer_id", "event_timestamp", "created_timestamp", "age", "gender", "tenure_months",
    "usage_frequency", "support_calls", "payment_delay_days", "subscription_type",
    "contract_length", "total_spend", "last_interaction_days", "churned", "tenure_age_ratio",
    "spend_per_usage", "support_calls_per_tenure", "spending_group", "tenure_group",
]

FEATURE_ROW_COLUMNS = [
    "customer_id", "event_timestamp", "created_timestamp", "age", "gender", "tenure_months",
    "usage_frequency", "support_calls", "payment_delay_days", "subscription_type",
    "contract_length", "total_spend", "last_interaction_days", "churned",
]

# Known category levels in their fixed ordinal order.
SUBSCRIPTION_LEVELS = ["Basic", "Standard", "Premium"]
CONTRACT_LEVELS = ["Monthly", "Quarterly", "Annual"]
GENDER_LEVELS = ["Female", "Male"]

# Model families in their listed order (earlier wins ties).
MODEL_FAMILIES = [
    "logistic_regression", "decision_tree", "random_forest", "boosted_trees",
    "weighted_boosted_trees", "best_round_boosted_trees",
]


def simple_type_name(dtype: T.DataType) -> str:
    """Short SQL name of a Spark type: bigint, int, float, double, string..."""
    return dtype.simpleString()
