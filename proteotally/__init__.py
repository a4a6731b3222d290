"""Protein abundance analytics for metagenomic studies, as PySpark jobs."""

__version__ = "0.1.0"
