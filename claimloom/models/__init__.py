"""Statistical models over claims, trained and applied with Spark."""
