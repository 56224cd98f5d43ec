"""Test data builders, reference implementations and comparison helpers. All data is synthetic."""
