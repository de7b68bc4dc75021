"""Readers and writers for feeds, rates, partitioned tables, databases and scratch space."""
