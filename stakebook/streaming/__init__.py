"""Structured Streaming jobs that incrementally update tables from the incoming feeds.

Each job reads the files of one feed, writes under ``output_dir`` and resumes from there on
restart. It stops after processing all available data, unless its trigger config (``pace``) keeps
it running. Late data is never dropped, so no job uses a watermark.
"""
