"""Small document tables with odd rows. All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, _row int"


def words(seed, n, vocabulary=2000):
    """Made-up words, drawn with a fixed seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def odd_texts():
    """Null, empty, blank, repeated, near-copied, shared-passage, looping, non-ASCII and very long texts."""
    shared, base = words(1, 40), words(2, 300)
    return [
        None, "", "   \n\t ", "word", base, base, base.replace("w1", "x1", 1), words(3, 50) + " " + shared + " " + words(4, 20),
        shared + "\n\n" + words(5, 60), "a b c " * 40, "é ü ß x " * 30, words(6, 20_000), words(7, 34), words(8, 35),
        "9 8 7 !!", "<|endoftext|> a  b   c\n d ",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one row delivered twice, nulls in every column but doc_id, and columns with clashing names."""
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 2}" if k % 5 else None, None, "mine", k) for k, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
