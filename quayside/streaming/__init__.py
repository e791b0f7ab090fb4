"""Streaming jobs that update tables incrementally as files and rows arrive.

Each run processes the data that arrived since the last run and then exits, which suits a scheduler.
Jobs checkpoint their progress in ``<output>/checkpoint``, and every batch is idempotent. There are
no watermarks: offices publish backfills years late, and those are processed like any other row.
"""
