"""Data quality checks for issues that permissive ingestion and cleaning handle silently."""
