"""Made-up documents with odd rows, shared by the tests of the text operators."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the cat sat on the mat while the dog ran over the hill and the birds sang in the old tree by the river"
GERMAN = "der hund lief über den hügel und die katze saß auf der matte während die vögel im alten baum am fluss sangen"


def documents() -> list[tuple]:
    """Ties, repeats, NULLs in every column but the id, no words, no letters and a long text."""
    rows = [(i, f"{ENGLISH} number {i} " + " ".join(f"w{i}x{j}" for j in range(i % 7)), "en", f"s{i % 3}") for i in range(40)]
    rows += [(40 + i, f"{GERMAN} nummer {i}", "de", "s1") for i in range(20)]
    rows += [(60 + i, "one text that many copies share, word for word, in every source", None, "s0") for i in range(30)]
    rows += [(90, None, "en", "s0"), (91, "", "en", None), (92, " \n\t ", None, None), (93, "12 34 !!", None, "s2"), (94, "a" * 50_000, None, "s2")]
    rows += [(95, f"{ENGLISH} " * 300, "en", "s2"), (96, "é ß 中文 😀 \x00   x", None, "s1")]
    return [(i, text, lang, source, None if text is None else len(text)) for i, text, lang, source in rows]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing(docs):
    """The documents with extra columns named like those that operators add."""
    from pyspark.sql import functions as F

    names = "size shard slot before draw lang_pred score fingerprint component_id target copies ids secrets distance kind words a b _key _lang _fit _clean".split()
    return docs.withColumns({n: F.lit("given") for n in names})


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
