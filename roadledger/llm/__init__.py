"""LLM training data preparation: filtering, deduplication, search and tokenisation."""
