"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from threadlake.functions.common import (
    is_active_author, iso_weekday, month_index, t1_target, t3, utc_date, utc_hour, utc_month,
)

__all__ = ["is_active_author", "iso_weekday", "month_index", "t1_target", "t3", "utc_date",
           "utc_hour", "utc_month"]
