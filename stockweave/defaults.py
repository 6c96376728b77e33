"""Default dates for the built-in queries.

They are based on the trading period from 1 to 14 April 2026. Jobs never read the system
clock themselves, so every run is reproducible.
"""

from datetime import date, datetime

PERIOD_START = date(2026, 4, 1)
REPORT_DATE = date(2026, 4, 14)
NEXT_PLANNING_DATE = date(2026, 4, 21)

# Timestamps are in UTC.
RUN_TIME = datetime(2026, 4, 15)
FIRST_LOAD_CUTOFF = datetime(2026, 4, 13)
