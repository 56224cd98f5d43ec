"""Readers and writers for feeds, the landing folder, partitioned tables and scratch space."""
