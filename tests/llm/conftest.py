"""Small documents with the odd cases every corpus operator has to bear."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, id string, start int, kept boolean, _lines int, _removed int"  # all but two clash with inner names


def made_up_rows(seed: int = 5) -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, periodic text, NULLs, empty and long ones."""
    rng = random.Random(seed)
    words = ["ja", "ne", "tak", "Möwe", "vier", "oha", "sonne", "a", "é", "日本"]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = "\n".join(sentence(30) for _ in range(3))
    texts = [None, "", " \n\t ", "kurz", "a b", "ab " * 300, "xyzxyzqw " * 60, shared, f"{shared}\n{sentence(40)}", shared]
    texts += [f"{sentence(60)}\n{shared[: 40 * i]}\n{sentence(20)}" for i in range(1, 12)]
    texts += [sentence(3000), sentence(70), texts[8].replace("ja", "nu", 1)]
    return [(i, t, "x", None, None, 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in made_up_rows()}
