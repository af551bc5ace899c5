"""Made-up documents with the oddities that text operators must survive."""

import pytest

#: Invented texts: null, empty, white space only, repeated, very long.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 3,
             "é ü 中文 " * 40, "word " * 3000, "<|endoftext|> it's 12 o'clock  \n\n x", "the same line\nthe same line\nother"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts as documents, with a column whose name clashes with inner ones."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"src{i % 2}", "x")
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, id string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
