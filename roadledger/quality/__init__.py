"""Data quality checks for the stored tables: completeness, plausibility and consistency."""
