"""Structured Streaming jobs that incrementally update tables as reports arrive.

Each job takes a stream and an output directory, which holds its table and checkpoint. When restarted with the
same directory, a job resumes without losing or duplicating rows.
"""
