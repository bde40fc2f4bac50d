import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture
def docs(spark):
    """Documents from (doc_id, text) rows, with columns that the operators use themselves."""
    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", "web", 0.5, 1, 2) for i, text in rows],
            "doc_id bigint, text string, lang string, source string, score double, key int, root int")
    return make
