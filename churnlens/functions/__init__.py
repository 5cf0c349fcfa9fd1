"""Column expressions shared by the operators (all JVM-side built-ins)."""

from churnlens.functions.columns import (
    canonical_text, parse_charges, churn_label, segment_of, signal_flags,
    risk_count, uniform_hash, segment_name,
)

__all__ = ["canonical_text", "parse_charges", "churn_label", "segment_of",
           "signal_flags", "risk_count", "uniform_hash", "segment_name"]
