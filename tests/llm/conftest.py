"""Model fixtures shared across tests."""

import pytest

from proteotally.llm.personal_data import fit_span_model
from proteotally.llm.span_examples import generate_synthetic_examples


@pytest.fixture(scope="session")
def span_model(spark):
    return fit_span_model(generate_synthetic_examples(spark))
