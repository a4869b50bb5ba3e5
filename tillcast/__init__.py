"""PySpark pipelines for restaurant receipts, local weather and streaming text feeds."""
