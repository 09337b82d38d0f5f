"""Structured Streaming jobs over arriving shop files.

Sources are Parquet folders that receive new files over time; each job keeps its
progress and state in a checkpoint folder, so it can be stopped and restarted without
losing or double-counting rows.  Jobs run with an available-now trigger: they process
everything that has arrived and stop, which also serves scheduled incremental runs.
"""
