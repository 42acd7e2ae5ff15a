import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from texts, or from (doc_id, text, lang, source) tuples."""
    def make(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "a") for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(*r, len(r[1]) if r[1] is not None else None) for r in full], DOCUMENTS)
    return make
