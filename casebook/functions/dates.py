"""Reading dates typed into spreadsheets.

Exports from spreadsheets mix several date spellings. ``parse_report_date``
accepts, after trimming outer white space:

* ``M/D/YY`` and ``M/D/YYYY`` (month first, as US spreadsheets write them),
* ``YYYY/M/D`` and ``YYYY-M-D``,

each with or without leading zeros. Two-digit years pivot at
``pivot_year``: with the default 69, years 69-99 are 19YY and 00-68 are 20YY.
Text in any other form, or naming no real day (``2/30/21``, ``13/1/21``),
reads as NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.functions.columns import ColumnLike, _col, strip_space

MONTH_DAY_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
YEAR_MONTH_DAY_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
YEAR_MONTH_DAY_DASH = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def parse_report_date(c: ColumnLike, pivot_year: int = 69) -> Column:
    s = strip_space(_col(c))

    def grab(pattern: str, group: int) -> Column:
        return F.regexp_extract(s, pattern, group).try_cast("int")

    short_year = F.regexp_extract(s, MONTH_DAY_YEAR, 3)
    mdy_year = (
        F.when(F.length(short_year) == 2,
               F.when(short_year.try_cast("int") >= pivot_year, short_year.try_cast("int") + 1900)
               .otherwise(short_year.try_cast("int") + 2000))
        .otherwise(short_year.try_cast("int"))
    )
    is_mdy = s.rlike(MONTH_DAY_YEAR)
    is_slash = s.rlike(YEAR_MONTH_DAY_SLASH)
    is_dash = s.rlike(YEAR_MONTH_DAY_DASH)
    year = (F.when(is_mdy, mdy_year)
            .when(is_slash, grab(YEAR_MONTH_DAY_SLASH, 1))
            .when(is_dash, grab(YEAR_MONTH_DAY_DASH, 1)))
    month = (F.when(is_mdy, grab(MONTH_DAY_YEAR, 1))
             .when(is_slash, grab(YEAR_MONTH_DAY_SLASH, 2))
             .when(is_dash, grab(YEAR_MONTH_DAY_DASH, 2)))
    day = (F.when(is_mdy, grab(MONTH_DAY_YEAR, 2))
           .when(is_slash, grab(YEAR_MONTH_DAY_SLASH, 3))
           .when(is_dash, grab(YEAR_MONTH_DAY_DASH, 3)))
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))
