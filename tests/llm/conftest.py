import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Build a small documents table; columns that a row leaves out are null."""
    def build(*texts, **columns):
        n = len(texts)
        values = {"doc_id": list(range(n)), "text": texts, "lang": [None] * n, "source": [None] * n,
                  "n_chars": [len(t or "") for t in texts]} | columns
        return spark.createDataFrame(list(zip(*values.values(), strict=True)), ", ".join(
            f"{k} {'string' if k in ('text', 'lang', 'source') else 'long'}" for k in values)).repartition(3)
    return build
