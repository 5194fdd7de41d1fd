"""Column helpers shared by the reports."""

from shoplens.functions.calendar import at, in_range, week_start
from shoplens.functions.ratios import per_unit, rate

__all__ = ["at", "in_range", "week_start", "rate", "per_unit"]
