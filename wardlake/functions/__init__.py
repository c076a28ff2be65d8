"""Column expressions used by the cleaning profiles, reports and disease jobs.

All are built from Spark SQL built-ins, so they stay inside whole-stage code generation.
"""

from wardlake.functions.bands import age_band, full_age_group, light_age_group, season
from wardlake.functions.dates import iso_calendar_date, month_start, strict_date
from wardlake.functions.names import title_name

__all__ = [
    "age_band",
    "full_age_group",
    "light_age_group",
    "season",
    "iso_calendar_date",
    "month_start",
    "strict_date",
    "title_name",
]
