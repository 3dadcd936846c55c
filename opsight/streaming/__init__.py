"""Structured Streaming jobs.

Every job takes a streaming DataFrame of raw lines, a checkpoint folder and
output folders, and returns the running query. With ``trigger_seconds`` a
job runs live at that interval; without, it processes what is available
and stops, which replays history through exactly the same code. Results
are written so that a restart from the checkpoint neither loses nor
repeats rows.
"""
