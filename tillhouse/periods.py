"""Start dates of the final periods of the 2024 trading year.

These are the default cutoffs for backfill stages and model train/test splits.
"""

from datetime import datetime

LAST_HALF_YEAR = datetime(2024, 7, 1)
LAST_QUARTER = datetime(2024, 10, 1)
LAST_MONTH = datetime(2024, 12, 1)
