"""Readers and writers: input tables, broker messages, the scored table, exports."""
