"""Reporting pipeline: marts, dashboard cards, the row count check and the request entry point."""
