from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table, with a column whose name clashes with a result's."""
    def build(texts, lang="en"):
        rows = [(i, t, lang, "made-up", None if t is None else len(t), "clash") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                           "kept string")
    return build
