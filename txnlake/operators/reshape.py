"""Generator expressions that produce rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_entries(
    label_col: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Explode `entries` into one row each, with the entry's name in `label_col` followed by its columns."""
    structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *[value.alias(column) for column, value in columns.items()]
        )
        for name, columns in entries.items()
    ]
    return F.inline(F.array(*structs))


def optimization_barrier(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so Catalyst cannot inline it into downstream filters and joins."""
    return F.explode(F.array(expr))
