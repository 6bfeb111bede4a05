"""The log jobs. Each public job takes ``(spark, root)``, reads named tables under ``root``
and returns its result as a lazy DataFrame (jobs that write a folder do so before returning)."""
