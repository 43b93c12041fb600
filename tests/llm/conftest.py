import random

import pytest

WORDS = {
    "en": "the and that with this from have they which their would there about other words".split(),
    "de": "und der die nicht eine auch sich werden oder wenn nach über durch können möchte".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, label int"


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er", "ing"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: plain, copied, null, empty, very long, repeated, and without letters.

    Two columns have names that the operators use themselves.
    """
    texts = [prose(i, 40 + i, "de" if i % 3 == 0 else "en") for i in range(60)]
    texts += [texts[1], texts[1], None, "", " \n ", "12 34 ... 56", "word", "Word", prose(99, 60_000),
              "x" * 50_000, "a<|endoftext|>b   café \U0001f600"]
    rows = [(i, t, "de" if i % 3 == 0 else "en", f"s{i % 4}" if i % 2 else "s0", None, "?", 1)
            for i, t in enumerate(texts)]
    rows[5] = (*rows[5][:2], None, None, *rows[5][4:])
    return [*rows, rows[7]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
