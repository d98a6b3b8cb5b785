"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside a higher-order function an outer expression is computed again for
    every element; a lambda variable is not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
