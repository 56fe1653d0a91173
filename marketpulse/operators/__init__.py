"""Reusable DataFrame operators: windows, rankings, ordered scans, joins."""
