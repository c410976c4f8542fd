"""Streaming jobs that keep tables up to date as reports arrive.

Reports can arrive out of order and arbitrarily late, so no job drops rows behind a watermark. All
jobs checkpoint to the warehouse and can resume after any interruption without losing or
duplicating rows.
"""
