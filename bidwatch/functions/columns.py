"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text cells that mean "no value" in delivered files. Lower-case "na" is a
# real country code and is deliberately absent.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def quoted(name: str) -> str:
    """Back-quote a column name so spaces and dots survive ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def null_if_missing(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """NULL where a text cell is exactly one of the missing-value tokens."""
    c = F.col(quoted(col)) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def entropy_term(p: Column | str) -> Column:
    """-p * log2(p), the contribution of one share to Shannon entropy."""
    c = F.col(p) if isinstance(p, str) else p
    return F.lit(0.0) - c * F.log2(c)


def positive_flag(x: Column | str) -> Column:
    """1 when the value is positive, otherwise 0 (NULL counts as 0)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.when(c > 0, F.lit(1)).otherwise(F.lit(0))


def log_transform(x: Column | str) -> Column:
    """Natural logarithm; NULL for zero or negative input instead of -inf."""
    c = F.col(x) if isinstance(x, str) else x
    return F.when(c > 0, F.log(c))


def positive_class_probability(probability: Column | str) -> Column:
    """Element 1 of an MLlib probability vector, as a double."""
    from pyspark.ml.functions import vector_to_array

    c = F.col(probability) if isinstance(probability, str) else probability
    return vector_to_array(c)[1].cast("double")
