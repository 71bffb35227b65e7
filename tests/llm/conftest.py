import pytest

from fraglens.llm.rows import start


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from (doc_id, text) rows, with a column whose name operators also use."""
    start(spark)

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x") for i, t in rows],
                                     "doc_id long, text string, lang string, row string")
    return make
