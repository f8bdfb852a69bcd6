"""Column helpers for work inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row.

    A column that stands inside a lambda is computed anew for every element; bound this way it is
    a variable.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
