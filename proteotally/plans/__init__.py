"""Restartable batch jobs that read input files and persist their results."""
