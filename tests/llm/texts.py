"""Invented texts with the oddities that real ones have."""

import random


def odd_texts(seed: int = 3, n: int = 120) -> list[str | None]:
    rng = random.Random(seed)
    parts = ["word", "Über", "naïve", "don't", "12", "3.14", "é", "漢字", "😀", "!!", "<|endoftext|>", "<|x", "a\nb", "\n", "\n\n", " ", "  ", "\t", " ", "\x1c", "x" * 40, "\r\n", "İ", "ΑΣ", "　"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", " ", ""]) for _ in range(rng.randrange(1, 200))) for _ in range(n)]
    paragraphs = [mark.join(["Plain words.", "More of them", "end"]) + mark[1:] for mark in ("\n", "\n\n", "\n\n\n", "\n\n\n\n")]
    return [None, "", " ", "a", " a", "a ", *paragraphs, *texts, "plain words only " * 900 + "end"]
