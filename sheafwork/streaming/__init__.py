"""Structured Streaming jobs that process manifest uploads and catalog changes.

Both feeds can deliver duplicates and rows that are days late, and late data must never be dropped.
The jobs therefore set no watermark: results are independent of row order and micro-batch boundaries.
"""
