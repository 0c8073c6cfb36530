"""Batch jobs for Bronze, Silver, Gold and the report, plus the daily pipeline that orchestrates them."""
