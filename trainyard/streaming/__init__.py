"""Structured Streaming versions of the batch jobs.

They reuse the batch operators and produce the same final results regardless of micro-batch
boundaries. No watermarks are set, because late data must never be dropped.
"""
