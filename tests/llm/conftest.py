import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) pairs, with columns whose names
    operators might use themselves."""

    def build(rows):
        return spark.createDataFrame(
            [(i, text, "x", 7, None) for i, text in rows],
            "doc_id long, text string, h1 string, position int, document string")

    return build


# Made-up texts: null, empty, blank, repeated, one-word, non-ASCII and very long ones.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "Two words"), (6, "word"), (7, "Zwölf Boxkämpfer jagen\nÉLÈVE"),
    (8, "one two three four five six"), (9, "ONE two\tthree  four five six"), (10, "one two three four five six"),
    (None, "one two three four five six"), (None, None), (11, "lorem ipsum dolor " * 40_000), (12, "x" * 300_000),
    (10, "one two three four five six"), (13, "日本語 テキスト"), (14, "\n\n\n"),
]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD
