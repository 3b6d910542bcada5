import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n string, id string, grp string, size string"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts: originals with exact and near copies, nulls, empty and
    very long texts, repeated rows, and columns whose names operators use too."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abdegilmnorstuéß") for _ in range(rng.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    texts = [text(rng.choice([1, 3, 4, 5, 12, 13, 14, 60, 150])) for _ in range(60)]
    for base in texts[:20]:
        words = base.split(" ")
        for changes in range(4):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy).upper() if changes == 1 else " ".join(copy))
    texts += [None, None, "", "", " \t\n", "a", "A", "日本語 テキスト", text(20_000), "x" * 50_000, "1 " * 20_000, "\U0001f600 ok"]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]), "9", "id", None, "") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[0], None, None, "", "", "", ""), (None, None, None, None, "", "", "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
