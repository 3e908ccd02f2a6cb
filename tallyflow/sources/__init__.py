"""Readers for stored tables, raw files, archives and the message bus."""
