"""Readers and writers: stored tables, vendor CSV exports, fetched sheet bodies,
correction payloads and report sinks."""
