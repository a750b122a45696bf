"""Small documents made up for the tests: copies, near copies, shared passages and odd texts."""

from __future__ import annotations

import random


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("river stone Étude market 42 paper light, under o'clock zwölf green. ring".split()) + str(rng.randint(0, 60))
            for _ in range(n)]


def documents() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    base, passage = words(rng, 120), words(rng, 30)
    texts: list[str | None] = [None, "", "   \n", "one", "two words", "a" * 5_000, "same same " * 40, " ".join(words(rng, 8_000))]
    texts += [" ".join(words(rng, rng.randint(1, 90))) for _ in range(20)]
    for changes in (0, 0, 1, 2, 3, 6, 12, 30):
        near = list(base)
        for k in rng.sample(range(len(near)), changes):
            near[k] = f"edit{rng.random()}"
        texts.append(" ".join(near))
    texts += [" ".join(words(rng, 25) + passage + words(rng, 25)) for _ in range(4)]
    texts += ["short copy of few words", "Short copy of few  words", "no break <|endoftext|> and \n\n  spaces \U0001f600"]
    return [(7 * k + 3, t) for k, t in enumerate(texts)]


def benchmark() -> list[tuple[int | None, str | None]]:
    long = next(t for _, t in documents() if t and len(t) > 40_000).split()
    return [(1, " ".join(long[100:140])), (2, "TWO, words!"), (3, None), (4, ""), (None, "one"), (5, "never seen anywhere at all"),
            (1, " ".join(long[100:140]))]
