"""Batch jobs. Each takes paths, writes its outputs, and is safe to rerun after an interruption.

``lookups`` is the folder of manually maintained lookup tables; see
:func:`quayside.sources.tables.read_lookup`.
"""
