"""Spark SQL expression builders.

Builders take and return SQL strings, so they can be composed in f-strings and used in `selectExpr`,
`where` and `spark.sql`. All expressions use only built-in Spark functions.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(
    exprs: Mapping[str, str] | None = None, /, **extra_exprs: str
) -> list[Column]:
    """Build aliased columns for `select` or `agg` from a mapping of names to SQL expressions."""
    return [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {**(exprs or {}), **extra_exprs}.items()
    ]
