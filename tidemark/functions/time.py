"""Time expressions: microsecond instants and commit numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Stand-in instant for rows that hold "from the start" (snapshot rows): far below any real
# timestamp yet exactly representable in a double, so floor divisions stay exact.
FROM_START = -(2**52)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a BIGINT column by a positive integer."""
    return F.floor(value / F.lit(divisor)).cast("bigint")


def commit_of(ts: Column | str, seconds: int = 10) -> Column:
    """The commit a timestamp falls in when a table commits every ``seconds`` seconds."""
    return floor_div(epoch_micros(ts), seconds * MICROS_PER_SECOND)
