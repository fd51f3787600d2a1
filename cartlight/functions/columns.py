"""Column expressions shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    sequence,
    transform,
    try_divide,
    when,
    xxhash64,
)

ColumnOrName = Column | str

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def _column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(_column(numerator).cast("double"), denominator)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(value), lit(0))


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), _column(value))


def sigmoid(logit: ColumnOrName) -> Column:
    """Convert a logit to a probability. Extreme logits saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-_column(logit)))


def log_loss(logit: ColumnOrName, label: int) -> Column:
    """Compute the log loss of a logit against ``label``. It stays finite for extreme logits."""
    neg_margin = -_column(logit) if label else _column(logit)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def seeded_hash(seed: int, salt: str, *values: ColumnOrName) -> Column:
    """Return a 64-bit hash that depends only on the seed, the salt and the values.

    Jobs use this instead of ``rand()`` for all randomness, so results are deterministic across
    partitionings and task retries. Different salts give independent hashes.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *values)


def random_vector(length: int, stddev: float, hash_col: str) -> Column:
    """Generate uniform floats with mean 0 and the given ``stddev``, seeded by ``hash_col``."""
    scale = stddev * 3**0.5 / 2.0**63
    return transform(
        sequence(lit(1), lit(length)),
        lambda index: (xxhash64(hash_col, index) * scale).cast("float"),
    )


def checksum(*columns: ColumnOrName) -> Column:
    """Aggregate ``columns`` into a checksum string that is independent of row order."""
    return total(xxhash64(*columns).cast("decimal(28, 0)")).cast("string")


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return expr(
        f"cast(array({', '.join(str(int(value)) for value in values)}) as array<bigint>)"
    )


def weekday_name(day: ColumnOrName) -> Column:
    """Map 0-6 to 'Sunday' through 'Saturday', and any other number to null."""
    day = _column(day)
    return when(day.between(0, 6), lit(list(WEEKDAYS))[day.cast("int")])
