"""Small document tables with odd rows. All texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, copies int, `a b` string"


def prose(seed: int, words: int, syllables: tuple[str, ...] = ("the", "an", "or", "st", "ing", "re", "on", "ed")) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice(syllables) for _ in range(pick.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, short, blank, empty, null and very long texts."""
    base, passage = prose(1, 200), prose(2, 60)
    near = [base[:i * 9] + ["changed"] + base[i * 9 + 1:] for i in range(1, 12)]
    rows = [base, base, *near, base[:150] + prose(3, 80), prose(4, 90) + passage + prose(5, 40), passage + prose(6, 30), passage * 2, prose(7, 30_000)]
    return [*map(" ".join, rows), "\n".join(base).upper(), "one two", "One  two", "one", "", " \t\n", None, None, "naïve café…  end", "12 34 !", "x" * 100_000]


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(3 * i + 5, text, None if i % 7 == 3 else "en", None if i % 5 == 0 else f"s{i % 3}", None, i, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0][:1] + rows[0][1:]], DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def unique_documents(documents):
    return documents.dropDuplicates(["doc_id"])
