"""Data sources and storage: feeds, file readers, stored tables and the catalog."""
