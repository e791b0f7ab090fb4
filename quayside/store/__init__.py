"""Versioned storage for the monthly fact table: writes, reads, merges and change tracking."""
