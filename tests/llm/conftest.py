import pytest

from orderlens.llm.corpus import read_table
from tests.support import data_dir

# Made-up texts with odd cases: null, blank, short, repeated within and across rows, non-Latin, long.
PASSAGE = " ".join(f"word{i}" for i in range(40))
TEXTS = [
    None,
    "",
    " \t\n",
    "one two",
    PASSAGE,
    f"A start. {PASSAGE} An end.",
    PASSAGE.replace("word20 ", "changed "),
    "again " * 60,
    "again " * 60,
    "Привет мир, 漢字 é\x00",
    "long text with many words " * 20_000,
]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Rows with a repeated row, a null id, and columns named like those that operators add."""
    rows = [(i, text, "en", "x", 0) for i, text in enumerate(TEXTS)] + [(3, "one two", "en", "x", 0), (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def documents(spark):
    return read_table(spark, data_dir("sf0.001"), "documents")
