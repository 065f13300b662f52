"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import re
from itertools import product
from random import Random
from string import ascii_lowercase, ascii_uppercase

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()
WORDS = "the of and to a in is it".split() + [
    "".join(parts) for count in (2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_WEIGHTS = [1 / rank for rank in range(2, len(WORDS) + 2)]

# Column names that the operators also use, included to test for name collisions.
CLASHING_COLUMNS = (
    "doc node rank row given length start offset score kept count labels words lines term gram "
    "position n_words n_tokens n_lines ids piece text_md5 text_hash class_id toxic sequence_id"
).split()


def prose(seed: int, words: int = 80) -> str:
    """Generate one line of sentences whose word frequencies follow Zipf's law."""
    sampled_words = Random(seed).choices(WORDS, _WEIGHTS, k=words)
    sentences = (
        " ".join(sampled_words[start : start + 9]) for start in range(0, words, 9)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


_EDGE_CASE_TEXT = "İstanbul K É ß 漢字かな 🙂\u00a0nbsp\u2003 wide\u0085 \x00nul\x1f it's  two   \n\n  end "
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c \n"),
    (9004, "\n".join(prose(-seed, 200) for seed in range(1000, 1150))),
    (9005, "x" * 30_000),
    (9006, "a repeated row that is given twice in the table"),
    (9006, "a repeated row that is given twice in the table"),
    (9007, "one id with this text"),
    (9007, "and the same id with quite another"),
    (None, "a text that has lost its id somewhere"),
    (None, None),
    (-9008, _EDGE_CASE_TEXT),
    (2**62, "?!... <|endoftext|> ###"),
]
