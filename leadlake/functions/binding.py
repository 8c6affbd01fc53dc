"""Let bindings for intermediate values in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced.

    Spark's subexpression elimination only applies outside conditionals and lambda functions.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)
