"""Tokenizer results word by word, kept for the next text.

Texts repeat their words, so a text is cut where the tokenizer itself always starts anew, and only pieces not
seen before are encoded. The result equals that for the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

# A space after other white space may share a token with it, so such texts are cut with more care.
_SPACE_RUN = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S)(?= )")


def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, running in the calling thread only: Spark's tasks fill the cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


class PieceCache(dict):
    """What ``encode`` returned for each piece. At ``limit`` pieces the cache starts again, so it stays bounded."""

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(pieces)
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            self.update(zip(part, self.encode(part)))


def spaced_pieces(text: str) -> tuple[str, list[str]]:
    """The part before the first safe cut, and the following pieces without the space that each starts with.

    A cut is safe before a space that follows a character other than white space: no token spans that place,
    and white space further on is not judged by what stands before it.
    """
    if _SPACE_RUN.search(text) or text[:1] == " ":
        first, *rest = _WORD_START.split(text)
        return first, [piece[1:] for piece in rest]
    first, *rest = text.split(" ")
    return first, rest
