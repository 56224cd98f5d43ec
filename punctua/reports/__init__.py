"""Read-only analyses of landed predictions, positions and polls.

Each report is a function that takes DataFrames and returns a DataFrame. Its
``run_<name>(spark, recording_dir)`` entry point runs it on the tables of a recording.
"""
