from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, key string"


@pytest.fixture
def make_docs(spark):
    """Documents from ``{doc_id: text}`` or pairs, with columns whose names the operators use themselves."""

    def make(texts):
        rows = list(texts.items()) if isinstance(texts, dict) else list(texts)
        return spark.createDataFrame(
            [(i, t, "en", None, len(t or ""), "clash", None) for i, t in rows], SCHEMA
        )

    return make
