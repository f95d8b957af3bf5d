"""Column expressions shared by the operators."""

from bidwatch.functions.columns import (
    MISSING_TOKENS,
    entropy_term,
    log_transform,
    null_if_missing,
    positive_class_probability,
    positive_flag,
    quoted,
)

__all__ = [
    "MISSING_TOKENS",
    "entropy_term",
    "log_transform",
    "null_if_missing",
    "positive_class_probability",
    "positive_flag",
    "quoted",
]
