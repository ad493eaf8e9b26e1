import pytest

from cellarml.llm.common import tokenizer_bytes
from cellarml.llm.sentencepiece_codec import MODEL_FILE

CLASHING = "key string, fp string, lang string, source string, score string, found string, word string, ids string"


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_bytes(MODEL_FILE)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented rows: no key, no text, blanks only, repeated rows, one very long text, and column names that operators might use."""
    texts = [(None, "words without a key"), (1, None), (2, ""), (3, " \t\n "), (4, "a short text about wine"),
             (4, "a short text about wine"), (5, "a short text about wine"), (6, "wort " * 150_000 + "ende"), (7, "12 !? 34"),
             (8, "Straße ▁ naïve 　 \x00 \U0001f377  twice"), (-9, "minus")]
    return spark.createDataFrame([(*row, *["x"] * 8) for row in texts], f"doc_id long, text string, {CLASHING}").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
