"""Column expressions shared by the operators. All are built-in Spark functions (no UDFs)."""

from claimscope.functions.exprs import (
    capped,
    decimal_sum,
    month_label,
    month_ordinal,
    ratio,
    seeded_unit,
)

__all__ = ["capped", "decimal_sum", "month_label", "month_ordinal", "ratio", "seeded_unit"]
