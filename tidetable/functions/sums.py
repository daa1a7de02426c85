"""Incremental sums of doubles that support retraction.

Adding and later subtracting doubles accumulates rounding error, and a single NaN or infinity
permanently corrupts a running total. Each value is therefore split into retractable components: a
decimal, the residual beyond the decimal's scale, and counters for values a decimal cannot hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tidetable.functions.sql_text import identifier

_DECIMAL_LIMIT = "1e15D"


def partial_sums(column: str) -> dict[str, Column]:
    """Return the per-row additive components of a column's sum, including ``<column>_count``."""
    value = f"double({identifier(column)})"
    fits_decimal = f"abs({value}) < {_DECIMAL_LIMIT}"
    is_large_finite = (
        f"abs({value}) >= {_DECIMAL_LIMIT} AND abs({value}) < double('inf')"
    )
    decimal_value = f"CAST({value} AS decimal(25, 9))"
    components = {
        "count": f"IF({value} IS NULL, 0L, 1L)",
        "exact": f"IF({fits_decimal}, {decimal_value}, 0)",
        "rest": f"IF({fits_decimal}, {value} - double({decimal_value}), 0D)",
        "huge": f"IF({is_large_finite}, {value}, 0D)",
        "huge_count": f"IF({is_large_finite}, 1L, 0L)",
        # Count NaN as both +inf and -inf, since their sum is NaN.
        "above": f"IF(isnan({value}) OR {value} = double('inf'), 1L, 0L)",
        "below": f"IF(isnan({value}) OR {value} = double('-inf'), 1L, 0L)",
    }
    return {f"{column}_{suffix}": expr(sql) for suffix, sql in components.items()}


def finalize_sum(column: str) -> Column:
    """Combine aggregated ``partial_sums`` into the final sum, or null if there are no values."""

    def get_component(suffix: str) -> str:
        return identifier(f"{column}_{suffix}")

    return expr(f"""
        CASE WHEN {get_component("count")} > 0 THEN
          double({get_component("exact")}) + {get_component("rest")}
          + IF({get_component("huge_count")} > 0, {get_component("huge")}, 0D)
          + IF({get_component("above")} > 0, double('inf'), 0D)
          + IF({get_component("below")} > 0, double('-inf'), 0D)
        END""")
