"""Text expressions measured in Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_points(c: Column | str) -> Column:
    """Length of a string in code points (NULL stays NULL)."""
    return F.char_length(F.col(c) if isinstance(c, str) else c)


def fixed_cell(c: Column | str, width: int = 25) -> Column:
    """A value's text padded on the right with spaces, or cut, to exactly ``width`` code points.

    NULL renders as a blank cell. Integers render in plain decimal.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.rpad(F.coalesce(col.cast("string"), F.lit("")), width, " ")
