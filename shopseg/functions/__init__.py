"""Column functions shared by the operators (all built-in Spark expressions)."""

from shopseg.functions.numeric import (
    cluster_label,
    entropy_term,
    finite_or_zero,
    guarded_ratio,
    months_since_epoch_utc,
    nan_to_null,
    round2,
)

__all__ = [
    "cluster_label",
    "entropy_term",
    "finite_or_zero",
    "guarded_ratio",
    "months_since_epoch_utc",
    "nan_to_null",
    "round2",
]
