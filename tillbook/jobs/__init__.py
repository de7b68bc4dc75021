"""Idempotent batch jobs that keep stored tables and database replicas up to date."""
