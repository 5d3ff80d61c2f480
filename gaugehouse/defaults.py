"""Default job arguments: the dates and conventions of the sample gauge network.

Jobs take their dates as parameters, so processing another period needs no code change.
"""

from datetime import date, datetime

# The observation period: start inclusive, end exclusive.
PERIOD_START = datetime(2024, 2, 27)
PERIOD_END = datetime(2024, 3, 12)

# Splits historical from recent data: initial load vs. incremental merge, training vs. scoring.
CUTOFF = datetime(2024, 3, 8)

# Ingestion time of the sample logger downloads.
LANDED_AT = datetime(2024, 3, 12)

# The time window of the sample SQL query, and the date before which a trial backfill pauses.
WINDOW_START = datetime(2024, 3, 8, 6)
WINDOW_END = datetime(2024, 3, 10, 6)
BACKFILL_PAUSE_DATE = date(2024, 3, 4)

# Allowed lateness for readings, measured from the end of their hour.
GRACE_MINUTES = 20

# The expected vertical datum for water levels.
STANDARD_DATUM = "VD1968"

# Stored timestamps are local wall-clock times at this UTC offset.
UTC_OFFSET_MINUTES = 7 * 60

# The provenance label attached to published results.
DATA_LABEL = "synthetic"
