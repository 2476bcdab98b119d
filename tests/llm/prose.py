"""Synthetic text generators and naive reference implementations of the operators' metrics."""

import random
import string
from collections.abc import Sequence


def generate_words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(generate_words(num_words, seed))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Return the text with words substituted, deleted or inserted at random positions."""
    rng = random.Random(str(seed))
    words = text.split()
    for word in generate_words(num_edits, ("edit", seed)):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[word], [], [word, words[pos]]])
    return " ".join(words)


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_token != right_token),
                )
            )
    return row[-1]
