import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; ids count from 0 and sources alternate."""

    def build(texts, extra=""):
        rows = [(i, text, "en", f"src{i % 2}", len(text or "")) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS + extra)

    return build
