import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string, ids string"


def invented_texts(count: int = 60, seed: int = 5) -> list[str | None]:
    """Made-up texts for the tests: random words, near and exact copies, shared passages, odd cases."""
    draw = random.Random(seed)
    words = ["Wort", "alder", "été", "naïve", "日本", "x1", "don't", "RIVER", "stone", "über", "lamp", "7", "green,", "fox."]
    words += [f"w{i}" for i in range(400)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.choice([3, 5, 14, 60, 200]))) for _ in range(count)]
    passage = " ".join(draw.choices(words, k=30))
    for at in range(0, count, 7):
        texts[at] = f"{texts[at]}\n{passage} {texts[at + 1 if at + 1 < count else 0]}"
    base = draw.choices(words, k=300)
    for edits in (1, 4, 9, 14, 20, 30):
        copy = list(base)
        for place in draw.sample(range(300), edits):
            copy[place] = "changed"
        texts.append(" ".join(copy))
    odd = [None, "", " \t\n", "one", "One", "a  b c d", "same words " * 40, "x" * 3000, "Licensed CC-BY and CC BY; all rights reserved."]
    return texts + odd + texts[:5] + [texts[3]] * 6


def write_documents(spark, folder, texts) -> str:
    """Write texts as the table ``documents``, with columns whose names operators use themselves."""
    rows = [(3 * i + 1, t, None, [None, "web", "books", "code"][i % 4], None, None, "k", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def texts():
    return {3 * i + 1: t for i, t in enumerate(invented_texts())}


@pytest.fixture(scope="session")
def corpus(spark, texts, tmp_path_factory):
    return write_documents(spark, tmp_path_factory.mktemp("corpus"), list(texts.values()))


@pytest.fixture(scope="session")
def no_documents(spark, tmp_path_factory):
    return write_documents(spark, tmp_path_factory.mktemp("empty"), [])
