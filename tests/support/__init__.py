"""Shared test utilities: synthetic tables, reference implementations of the jobs, and row comparison helpers."""
