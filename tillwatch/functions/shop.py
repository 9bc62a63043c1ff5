"""Shared expressions for client platforms, monetary sums, null handling and approximate user counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client platforms. Android is the fallback for misspelt, unknown and null clients.
PC, IOS, ANDROID = PLATFORMS = ("pc", "iOS", "android")

# A user HyperLogLog sketch has 2^14 registers: about 16 kB, with a standard error below 1%.
SKETCH_PRECISION = 14


def platform(client_col: str = "client") -> Column:
    return F.when(F.col(client_col).isin(PC, IOS), F.col(client_col)).otherwise(ANDROID)


def coalesce_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(column))


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts before casting to double, so the result doesn't depend on summation order."""
    return total(amount).cast("double")


def user_sketch() -> Column:
    """Aggregate user names into a HyperLogLog sketch, hashing them first because sketches skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64("user_name"), SKETCH_PRECISION)
