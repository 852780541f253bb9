"""Small made-up texts for the corpus operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A function that makes up ``n`` words, the same for the same seed."""

    def words(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))

    return words


@pytest.fixture(scope="session")
def odd_texts(prose) -> list[str | None]:
    """Null, empty, blank, short, repeated and very long made-up texts."""
    return [None, "", " \n\t\n", "one", "a b c d", prose(1, 40), prose(1, 40), "x\n" * 5, prose(2, 3000),
            "Of " * 60, "a\x0bb\x0cc\r\nd\u00a0e", "THE &&& ### the"]
