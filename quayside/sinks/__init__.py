"""Idempotent writers. Rewriting the same rows never duplicates them, so jobs are safe to rerun."""
