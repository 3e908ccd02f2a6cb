"""Execution helpers for lineage truncation, broadcast decisions and concurrent actions."""
