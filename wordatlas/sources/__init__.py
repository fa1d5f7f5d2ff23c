"""Readers and writers: input tables, message topics, point files and stored results."""
