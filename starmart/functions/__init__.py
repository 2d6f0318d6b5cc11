"""Column expressions shared by the operators; all are built-in Spark functions."""

from starmart.functions.calendar import calendar_columns, day_of_week_name, weekday_number
from starmart.functions.money import mean_half_up, percent_half_up
from starmart.functions.text import integer_id, is_missing, text_length

__all__ = [
    "calendar_columns",
    "day_of_week_name",
    "weekday_number",
    "mean_half_up",
    "percent_half_up",
    "integer_id",
    "is_missing",
    "text_length",
]
