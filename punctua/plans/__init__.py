"""Batch jobs that read a layer, apply operators and overwrite date partitions in the next layer.

Each ``run_<name>(spark, recording_dir)`` function runs a job over an entire recording, with its
tables in scratch space, and returns the job's stored output.
"""
