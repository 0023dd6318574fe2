import os

import pytest


@pytest.fixture(scope="session")
def small_documents(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def frame(spark):
    """Rows of documents, with columns whose names clash with the operators' own."""
    def build(rows, extra="size long, path string, hash string"):
        width = len(extra.split(","))
        rows = [tuple(row) + (None,) * (3 - len(row)) for row in rows]
        return spark.createDataFrame([row + (None,) * width for row in rows],
                                     "doc_id long, text string, source string, " + extra)
    return build
