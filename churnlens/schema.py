"""Table schemas, column roles, value domains and rule sets."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 21 columns of the customer snapshot, in their published order.
CUSTOMER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]

INT_COLUMNS = ["SeniorCitizen", "tenure"]
DOUBLE_COLUMNS = ["MonthlyCharges"]

# Spelling of every categorical value, per column (the canonical domain).
YES_NO = ["Yes", "No"]
ADDON_DOMAIN = ["Yes", "No", "No internet service"]
DOMAINS: dict[str, list[str]] = {
    "gender": ["Male", "Female"],
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "MultipleLines": ["Yes", "No", "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": ADDON_DOMAIN,
    "OnlineBackup": ADDON_DOMAIN,
    "DeviceProtection": ADDON_DOMAIN,
    "TechSupport": ADDON_DOMAIN,
    "StreamingTV": ADDON_DOMAIN,
    "StreamingMovies": ADDON_DOMAIN,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": YES_NO,
    "PaymentMethod": ["Electronic check", "Mailed check",
                      "Bank transfer (automatic)", "Credit card (automatic)"],
    "Churn": YES_NO,
}

# Service placeholders that mean "not subscribed"; they collapse to "No".
COLLAPSE_TO_NO = ["No internet service", "No phone service"]

# The 15 categorical attributes (customerID and Churn excluded).
CATEGORICAL_COLUMNS = [c for c in CUSTOMER_COLUMNS if c in DOMAINS and c != "Churn"]

# Yes/No columns encoded as a single 0/1 feature.
BINARY_COLUMNS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling"]
# Categoricals encoded as one dummy per value seen in training.
ONE_HOT_COLUMNS = [c for c in CATEGORICAL_COLUMNS if c not in BINARY_COLUMNS]
# Numeric features passed through unscaled (scaled for the linear models).
NUMERIC_FEATURES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
SCALED_COLUMNS = ["tenure", "MonthlyCharges", "TotalCharges"]
# Numeric inputs of the segment driver trees (all other inputs are categorical).
DRIVER_NUMERIC = ["SeniorCitizen", "MonthlyCharges"]
DRIVER_INPUTS = CATEGORICAL_COLUMNS + ["MonthlyCharges"]

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("SeniorCitizen", T.IntegerType()),
    T.StructField("Partner", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("PhoneService", T.StringType()),
    T.StructField("MultipleLines", T.StringType()),
    T.StructField("InternetService", T.StringType()),
    T.StructField("OnlineSecurity", T.StringType()),
    T.StructField("OnlineBackup", T.StringType()),
    T.StructField("DeviceProtection", T.StringType()),
    T.StructField("TechSupport", T.StringType()),
    T.StructField("StreamingTV", T.StringType()),
    T.StructField("StreamingMovies", T.StringType()),
    T.StructField("Contract", T.StringType()),
    T.StructField("PaperlessBilling", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.StringType()),
    T.StructField("Churn", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Column order of a cleaned account row.
CLEAN_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields] + ["label"]


@dataclass(frozen=True)
class Signal:
    """A risk signal: the attribute holds its risky value."""
    attribute: str
    value: str


@dataclass(frozen=True)
class Rules:
    """Segment rules: lifecycle boundaries, ordered risk signals and drivers.

    ``signals`` is in priority order (the order explanations use).
    ``drivers`` maps a segment to its driver attributes, most important first.
    """
    boundaries: tuple[float, ...]
    signals: tuple[Signal, ...]
    drivers: dict[int, tuple[str, ...]] = field(default_factory=dict)

    @property
    def n_segments(self) -> int:
        return len(self.boundaries) + 1


# The rule set the reports use by default: lifecycle boundaries at 10.5, 22.5
# and 54.5 months; signals fibre internet, no online security, monthly
# contract (in that priority); per-segment drivers as published.
REPORT_RULES = Rules(
    boundaries=(10.5, 22.5, 54.5),
    signals=(Signal("InternetService", "Fiber optic"),
             Signal("OnlineSecurity", "No"),
             Signal("Contract", "Month-to-month")),
    drivers={0: ("MonthlyCharges", "InternetService", "OnlineSecurity"),
             1: ("MonthlyCharges",),
             2: ("Contract", "MonthlyCharges"),
             3: ("Contract", "PaymentMethod")},
)

SEED = 42
