"""Readers, writers, partitioned stores and catalog tables."""
