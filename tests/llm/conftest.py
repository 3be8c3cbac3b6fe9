import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text, lang, source) rows."""

    def make(rows):
        return spark.createDataFrame([(*row, len(row[1]) if row[1] else None) for row in rows], DOCUMENTS)

    return make
