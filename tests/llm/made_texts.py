"""Made-up prose for the tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "pra", "sto", "vi") for b in ("da", "gel", "hor", "tim", "r", "s")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))
