"""Models that generate suggestions for curators from the centers' past submissions."""

from datetime import datetime, timezone

# Train/test split cutoff: models are trained on earlier data and evaluated on the rest.
TRAINING_END = datetime(2024, 1, 1, tzinfo=timezone.utc)
