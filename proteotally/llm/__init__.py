"""Operators that prepare text corpora and their embeddings for training language models."""

from proteotally.functions.kernels import register_pickle_by_value

register_pickle_by_value(__name__)
