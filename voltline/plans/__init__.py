"""Whole jobs: each function takes ``(spark, data_dir, **params)``, reads the landed tables in
``data_dir`` and returns the result DataFrame (lazily; nothing is collected)."""

# The instant the landed data treats as "now": the default ``as_of`` of scheduled jobs.
DEFAULT_AS_OF = "2026-01-25 00:00:00"
