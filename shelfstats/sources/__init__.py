"""Readers and writers for input tables, extracts, the source database, the record store and the outbox."""
