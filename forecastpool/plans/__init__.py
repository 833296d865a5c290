"""End-to-end jobs over the study tables, each a function of (spark, data folder)."""
