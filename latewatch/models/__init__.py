"""Statistical models, each fitted to a bounded-size Spark aggregate of all events."""
