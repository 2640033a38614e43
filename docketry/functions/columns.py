"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, inline, struct, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Manually entered headers may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it.

    Spark's common subexpression elimination does not apply across or within lambdas, so a header that
    is referenced for each row of its table would otherwise be reparsed every time.
    """
    return transform(array(value), func)[0]


def once(**values: Column) -> Column:
    """Build a ``select`` expression with one column per keyword argument, each evaluated once per row.

    Predicate pushdown copies a projected expression into the filter, which would repeat an expensive
    parse. The single-row generator used here acts as a pushdown barrier.
    """
    return inline(array(struct(*[value.alias(name) for name, value in values.items()])))


def array_tail(array_col: ColumnOrName) -> Column:
    """Return the array without its first element."""
    return F.filter(array_col, lambda _, index: index > 0)


def array_index_of(array_col: ColumnOrName, value: Column | str) -> Column:
    """Return the zero-based index of the first ``value`` in the array, or -1 (for which ``get`` returns null)."""
    return (array_position(array_col, value) - 1).cast("int")
