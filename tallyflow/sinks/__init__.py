"""Idempotent output writers."""
