"""Reusable DataFrame operators: scans, windows, lateness, joins, patterns, timers."""
