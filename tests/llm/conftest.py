"""Model fixtures shared across test modules."""

from __future__ import annotations

import pytest

from rollbook.llm.bpe import load_vocabulary
from rollbook.llm.html_extraction import bootstrap_labels, train_extractor
from rollbook.llm.personal_data import learn_span_model
from rollbook.llm.queries import read_corpus


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def span_model(spark, small_dir):
    return learn_span_model(read_corpus(spark, small_dir))


@pytest.fixture(scope="session")
def extractor(spark, small_dir):
    return train_extractor(bootstrap_labels(read_corpus(spark, small_dir, "pages")))
