"""Column expressions for monetary amounts, ratios and deterministic random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_AMOUNT = 9e16


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents so that sums are exact and independent of row order."""
    error_message = F.concat(
        F.lit("An amount is too large to count in cents: "), amount.cast("string")
    )
    validated_amount = F.when(
        F.abs(amount) > _MAX_AMOUNT, F.raise_error(error_message)
    ).otherwise(amount)
    return F.rint(validated_amount * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to an amount, treating null (e.g. from an empty sum) as 0."""
    return F.coalesce(cents, F.lit(0)) / 100


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 when `denominator` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded half to even to two decimals, or 0 when `denominator` is 0."""
    return F.rint(safe_divide(numerator, denominator) * 100 * 100) / 100


def deterministic_uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on `key`, `salt` and `seed`.

    Unlike `rand`, it is stable across repartitioning and task retries. Different salts produce
    independent values.
    """
    hash_value = F.xxhash64(F.lit(salt), F.lit(seed), key)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
