"""Default dates, thresholds and random seed for the jobs."""

from datetime import UTC, datetime

# Features include events at or after this timestamp.
CUTOFF = datetime(2019, 10, 1, tzinfo=UTC)

# Recency is measured relative to this timestamp.
REFERENCE_DATE = datetime(2019, 11, 30, tzinfo=UTC)

# The purchase model trains on features up to AS_OF, labelled by purchases in the next HORIZON_DAYS.
AS_OF = datetime(2019, 11, 23, tzinfo=UTC)
HORIZON_DAYS = 7

# Accounts with at least this many events are treated as shared or automated.
SHARED_ACCOUNT_EVENT_THRESHOLD = 500

SEED = 42
