"""Small documents that the tests of the corpus operators share."""

from __future__ import annotations

import random

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    """Made-up text: ``n`` words of a small vocabulary."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5))) for _ in range(n))


def edits(n: int, changed: int) -> list[str]:
    """Made-up texts: ``n`` copies of one notice of 360 words, each with ``changed`` words replaced."""
    draw = random.Random(n)
    notice, texts = [f"w{draw.randrange(4000)}" for _ in range(360)], []
    for _ in range(n):
        own = list(notice)
        for k in draw.sample(range(len(own)), changed):
            own[k] = f"w{draw.randrange(4000)}"
        texts.append(" ".join(own))
    return texts


def linked_texts(texts: list[str], width: int) -> list[int]:
    """By text, the first one that links of 80% of the shingles reach, from comparing all pairs."""
    lists = [t.split(" ") for t in texts]
    sets = [{tuple(own[k : k + width]) for k in range(len(own) - width + 1)} for own in lists]
    column = {shingle: k for k, shingle in enumerate(set().union(*sets))}
    table = np.zeros((len(sets), len(column)), np.float32)
    for row, own in zip(table, sets, strict=True):
        row[[column[shingle] for shingle in own]] = 1
    shared, size = table @ table.T, table.sum(axis=1)
    close = 100 * shared >= 80 * (size[:, None] + size - shared)
    first = [-1] * len(texts)
    for start in range(len(texts)):
        reached = [start] if first[start] < 0 else []
        for i in reached:
            if first[i] < 0:
                first[i] = start
                reached += np.flatnonzero(close[i]).tolist()
    return first


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Made-up documents: plain, equal, nearly equal, nested, tiny, odd, empty and null ones."""
    long = words(1, 400)
    shared = words(2, 120)
    edited = long.split(" ")
    edited[200] = "changed"
    texts = [
        long, long, " ".join(edited), words(3, 300), f"{words(4, 40)}\n{shared}\n{words(5, 40)}", f"{words(6, 30)}\n{shared}",
        "aaaa " * 500, "one", "One two", "one two", "", None, "!!! ... ###", "\n\n", "日本語 テキスト ▁ \x00 end", words(7, 3000),
        f"{words(8, 12)}\n{words(8, 12)} more\n{words(8, 12)}",
    ]
    return [(i * 3, t, "xx" if i % 2 else None, None, len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
