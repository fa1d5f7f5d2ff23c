"""Batch jobs that build, maintain and export stored tables."""
