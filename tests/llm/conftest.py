"""Texts that the tests make up: ordinary, odd, repeated and long ones."""

import random

import pytest

WORDS = "the of and to in stone river green lamp under seven windy paper cloud north Ätna été ñandú x".split()


def prose(rng: random.Random, n: int, words=tuple(WORDS)) -> str:
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", ", ", ".\n", "\t"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list:
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = tuple(f"{a}{b}" for a in WORDS[:12] for b in ("", "s", "ing", "Ly"))
    long = prose(rng, 400, vocabulary)
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    out = [None, "", "   \n ", "one", "a b c d", "\u0000 odd   space joined", long, long, long + " tail", long.replace(" the", " a", 3),
           "x " * 120, "same line here\n" * 40, f"{passage} mid {passage}", passage, " ".join(passage.split()[:34]), " ".join(passage.split()[3:38])]
    out += [prose(rng, rng.randrange(1, 300), vocabulary) for _ in range(40)]
    out += [f"{prose(rng, 30, vocabulary)} {passage} {prose(rng, 30, vocabulary)}" for _ in range(5)]
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts under ids from 0, dealt to several partitions."""
    rows = [(i, t, ("en", "de", None)[i % 3], f"src{i % 4}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string").repartition(5, "doc_id")
