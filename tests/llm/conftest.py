import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, bits long, row string, n_words int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text), with further columns whose names operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, t, "en", None, None, 1, 2, "x", 3) for i, t in rows], SCHEMA)
