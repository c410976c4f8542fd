"""Change processing: update feed upserts, version history and download diffs."""
