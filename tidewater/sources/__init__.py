"""Readers for the event tables, the raw message feed and the replayable source."""
