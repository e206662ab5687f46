"""Sinks: run-stamped text folders and the console."""
