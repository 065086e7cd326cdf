"""Default parameters of the scheduled jobs.

Jobs never read the clock: the run timestamp and the business dates are
parameters, and these are the values the registered jobs use.
"""

from __future__ import annotations

import datetime as dt

from seatwise.plans.dashboard import Selection

UTC = dt.timezone.utc

#: Load timestamp stamped on staged rows and gold tables.
RUN_TS = dt.datetime(2026, 12, 31, 0, 0, 0, tzinfo=UTC)

#: Business date against which change requests are checked.
REQUEST_AS_OF = dt.date(2026, 12, 1)

#: Last day considered by the occupancy reports.
OCCUPANCY_AS_OF = dt.date(2026, 12, 31)

#: First day of the vacancy window.
VACANCY_FROM = dt.date(2019, 1, 1)

#: Day of the point-in-time headcount.
HEADCOUNT_ON = dt.date(2026, 6, 30)

#: Day of the point-in-time position view.
POSITION_ON = dt.date(2027, 3, 1)

#: Range of the daily occupancy series.
SERIES_FROM = dt.date(2026, 1, 1)
SERIES_TO = dt.date(2026, 12, 31)

#: Start of every initial position version.
POSITION_START = dt.date(2025, 1, 1)

#: Calendar range.
CALENDAR_FROM = dt.date(2020, 1, 1)
CALENDAR_TO = dt.date(2034, 12, 31)

#: Split point between the first and second incremental staging run.
HIGH_WATER_CUTOFF = dt.datetime(2026, 12, 15, 0, 0, 0, tzinfo=UTC)

#: Entity browser defaults.
SEARCH_POSITIONS = "Engineer"
SEARCH_EMPLOYEES = "Nú"
SEARCH_DEPARTMENTS = "Op"
SEARCH_STATUS = "current"
GLOBAL_FILTER_TEXT = "nurse"
PAGE = 3
PAGE_SIZE = 50
#: First and last day of the month-end headcount trend.
TREND_FROM = dt.date(2019, 1, 1)
TREND_TO = dt.date(2026, 12, 31)

#: Dates and departments that the filtered dashboard shows.
DASHBOARD = Selection(dt.date(2025, 1, 1), dt.date(2026, 12, 31), {"department_id": ("DEPT-PPL", "DEPT-DC", "DEPT-WARD", "DEPT-ACAD")})
