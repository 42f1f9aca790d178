"""Synthetic text data for the tests."""

from random import Random

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung ein ich ver keit zu pf ä ü".split(),
    "fr": "eau que oi é è ç elle aux ier ou".split(),
}


def make_prose(rng: Random, n_words: int, language: str = "en") -> str:
    """Generate a single line of sentences made of random pseudo-words."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words)
        .rstrip(".")
        .capitalize()
        + "."
    )


LONG_TEXT = "\n".join(make_prose(Random(seed), 400) for seed in range(150))

# Null ids and texts, empty and blank texts, a duplicate row, one id with two texts, and special characters.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (None, "A row without an id."),
    (None, None),
    (904, "The same row comes twice."),
    (904, "The same row comes twice."),
    (905, "One id"),
    (905, "has two texts"),
    (906, "\ufeffÉ \U0001f620 İ\u00a0ß  \0 漢字。"),
    (907, "a" * 5000),
    (-908, LONG_TEXT),
]
