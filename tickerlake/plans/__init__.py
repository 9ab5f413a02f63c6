"""One function per job, taking ``(spark, root)`` and returning a DataFrame."""
