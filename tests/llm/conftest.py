from __future__ import annotations

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented documents: copies, near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    letters = "abcdefghijklmnop"
    pool = ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(draw.choices(pool, k=n))

    shared, base = prose(30), prose(120)
    found: dict[int, str | None] = {i: prose(draw.randint(1, 150)) for i in range(40)}
    found |= {40 + i: f"{prose(20)}\n{shared}\t {prose(15)}" for i in range(12)}
    for i in range(30):
        words = base.split(" ")
        for _ in range(i % 6):
            words[draw.randrange(len(words))] = "changed"
        found[60 + i] = " ".join(words)
    small = prose(12).split(" ")
    found |= {100 + i: " ".join(small[:12 - i % 3]) for i in range(6)}
    found |= {110: None, 111: "", 112: " \n\t ", 113: "one", 114: "ONE", 115: "two words",
              116: prose(30_000), 117: "été 中文 \U0001f600 x", 118: shared}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with columns named like those that the operators add."""
    return spark.createDataFrame(
        [(i, t, 1, "x", 2) for i, t in texts.items()],
        "doc_id long, text string, size int, kept string, chunk int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
