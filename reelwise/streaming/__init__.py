"""Structured Streaming jobs.

Each job takes a streaming DataFrame from any source and a table store, and returns a writer for
which the caller sets the trigger. All jobs resume after a restart with exactly-once semantics.
"""
