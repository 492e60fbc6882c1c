"""Made-up texts for the tests."""

from __future__ import annotations


def word_text(rng, n: int) -> str:
    """Made-up words from a few syllables."""
    parts = ["ba", "do", "ki", "lu", "mer", "nat", "os", "pri"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))
