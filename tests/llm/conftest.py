import pytest

# Made-up rows: nulls in every column, an empty text, repeated rows and ids, a
# long text and columns whose names the operators use themselves.
LONG = " ".join(f"w{i % 5000}" for i in range(60_000))
ROWS = [(1, "one two three four five six", "en", "a"), (2, "One two three four five six", "en", "a"),
        (3, None, "en", "a"), (4, "", None, None), (None, "no id here at all", "de", "b"), (5, LONG, "de", "b"),
        (6, "repeated row", "en", "b"), (6, "repeated row", "en", "b"), (7, " \n\t ", "en", "a")]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame([(*r, 1, "x", 2.0, "y") for r in ROWS],
                                 "doc_id long, text string, lang string, source string, size int, kind string, "
                                 "positions double, value string")


@pytest.fixture(scope="session")
def vocabulary():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
