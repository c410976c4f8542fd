"""Data cleaning: deduplication, free-text spelling correction and location imputation."""
