"""Workforce-equity analytics on Spark: cleaning, audits, scores, retrieval, models and streams."""
