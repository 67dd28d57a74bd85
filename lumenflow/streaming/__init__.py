"""Structured Streaming jobs.

Every job takes a checkpoint folder: a restart resumes from the last committed batch,
so no input is lost or counted twice. Outputs are written per batch with overwrite of
that batch's folder, so a batch retried after a failure replaces its own output.
"""
