"""Alerts on repeated login failures, and analysis of post-alert activity."""
