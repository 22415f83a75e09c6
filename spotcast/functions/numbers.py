"""Helpers for numeric feed values. Within the library, missing values are always null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, col, expr, lit, when

# Values closer than this are treated as equal in comparisons that affect results.
TOLERANCE = 1e-9

# Spark's cast also accepts "NaN", "12.5d" and hexadecimal, which are not valid measurements.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    template = "IF(abs(`{0}`) < double('inf'), `{0}`, NULL) AS `{0}`"
    return df.selectExpr(
        [template.format(c) if t == "double" else f"`{c}`" for c, t in df.dtypes]
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal, optionally space-padded, as a double; return null for other input."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_double_array(expressions: Sequence[str]) -> Column:
    """Combine columns or SQL expressions into an array of doubles."""
    return expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")


def to_cents_per_kwh(eur_per_mwh: Column) -> Column:
    """Convert a wholesale price in EUR/MWh to cents/kWh, the consumer-facing unit."""
    return eur_per_mwh / 10


def format_two_decimals(value: Column) -> Column:
    """Format a number with exactly two decimal places, preserving nulls."""
    return call_function("format_number", value, lit("0.00"))


def percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` for two counts, rounded half to even to two decimal places.

    Uses decimal division because binary floating point cannot represent ties such as 0.025 exactly.
    """
    percentage = (count * 100).cast("decimal(19, 0)") / total.cast("decimal(17, 0)")
    return bround(percentage, 2).cast("double")
