"""Fixed run timestamps that make the predefined queries deterministic."""

from datetime import datetime, timezone

EARLIER_RUN = datetime(2024, 3, 1, tzinfo=timezone.utc)
LATEST_RUN = datetime(2024, 5, 1, tzinfo=timezone.utc)

LATEST_RUN_SQL = f"TIMESTAMP '{LATEST_RUN:%Y-%m-%d %H:%M:%S}'"
