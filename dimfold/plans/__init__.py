"""End-to-end jobs over the raw tables.  Each job takes ``(spark, root)`` where ``root`` is the
folder holding the raw tables, and returns a DataFrame (the written table where a job writes)."""
