"""Structured Streaming jobs.

Each ``start_<job>`` function takes streaming DataFrames, the job's tables and a ``Schedule``, and
returns the running query. Each ``run_<name>(spark, recording_dir)`` function replays a full
recording through a job, using tables in scratch storage, and returns the job's output.
"""
