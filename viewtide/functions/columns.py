"""Small general-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, coalesce, inline, lit, struct

ColumnOrName = Column | str

UNKNOWN = "unknown"
ALL = "*"


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def or_unknown(col: ColumnOrName) -> Column:
    """Replace nulls with the reporting label "unknown"."""
    return coalesce(col, lit(UNKNOWN))


def or_zero(col: ColumnOrName) -> Column:
    return coalesce(col, lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the floating-point conversion of ``/``."""
    return call_function("div", dividend, lit(divisor))


def full_match(col: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return as_column(col).rlike(rf"\A(?:{pattern})\z")


def explode_rows(*row_specs: dict[str, Column]) -> Column:
    """Explode each input row into one row per spec. Each spec maps output column names to expressions."""
    structs = [
        struct(*(col.alias(name) for name, col in spec.items())) for spec in row_specs
    ]
    return inline(array(*structs))
