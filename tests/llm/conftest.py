import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Make a table like ``documents`` from texts, with an extra column that looks like a result."""
    def make(texts, lang="en", source="a"):
        rows = [(k, t, lang, source, len(t or ""), "x") for k, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    return make
