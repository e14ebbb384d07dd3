"""Idempotent multi-step jobs that read from and write to the given paths."""
