"""Models trained on the feeds.

Each predictive model has a function that builds examples from past rows only, and a class that
fits and scores them. ``run_<name>(spark, recording_dir)`` trains on the days before a holdout date
and scores the days on or after it.
"""

from datetime import date

# Default start of the holdout period. Earlier days are used for training.
DEFAULT_HOLDOUT_FROM = date(2026, 11, 2)
