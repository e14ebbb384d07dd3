"""Readers and data quality checks for newline-delimited JSON exports of the store.

A *record* is a line that is exactly one JSON object. Exports are written by other tools and may
contain log lines, truncated lines and fields of the wrong type; none of these ever fails a job.
"""
