"""Default parameter values shared by several jobs.

Jobs never read the system clock, so runs are reproducible. The scheduler passes in the current time.
"""

from datetime import date, datetime

AS_OF = datetime(2025, 3, 12, 12)
CLOCK = datetime(2025, 3, 12, 14, 30)
REPORT_DATE = date(2025, 3, 12)
REPORT_MONTH = date(2025, 2, 1)
FIRST_BUSINESS_DAY = date(2025, 1, 22)
LAST_BUSINESS_DAY = date(2025, 3, 11)
TRAINING_CUTOFF = datetime(2025, 2, 24)
