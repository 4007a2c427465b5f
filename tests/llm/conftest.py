from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, code string, words string, keep string, epochs string, last string, language string, lines_left string, level_0_lang string, cut string, times string, spans string"


def made_up_texts() -> dict[int, str | None]:
    """Invented word salad with copies, small edits, shared lines and passages, and odd texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, common = prose(60), "Shared Footer Line"
    texts: dict[int, str | None] = {}
    for i in range(60):
        texts[i] = "\n".join(prose(rng.randint(1, 70)) for _ in range(rng.randint(1, 5)))
        if i % 4 == 0:
            texts[i] += f"\n  {common if i % 8 else common.upper()}\t\nend"
        if i % 7 == 0:
            texts[i] = f"{shared}\n{texts[i]}"
    for i in range(60, 75):
        words = texts[i % 5].split(" ")
        words[i % len(words)] = "edited"
        texts[i] = " ".join(words) if i % 3 else texts[i % 5]
    texts |= {80: None, 81: "", 82: " \n\t\n ", 83: "é", 84: "x " * 30000, 85: "A b C", 86: "a b c", 87: prose(20000), 88: "!!! 123 ???", 89: "a" * 500}
    return texts


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), "n", "c", "w", "k", "e", "l", "g", "f", "0", "c", "t", "p") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
