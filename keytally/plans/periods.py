"""Default cutoff timestamps that queries use to split their input."""

from datetime import UTC, datetime

# Records before this time form the initial historical load; the rest arrive incrementally.
CUTOVER_TIME = datetime(2024, 3, 11, tzinfo=UTC)
# Models are trained on records before this time and applied to the rest.
TRAINING_END = datetime(2024, 3, 15, tzinfo=UTC)
