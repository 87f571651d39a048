"""Splitting texts into the pieces that byte-pair merges never cross.

Texts of ASCII, western European letters and common typographic marks are split
with one compiled pattern. Any other text goes through the tokenizer's own
normalizer and splitter, so the pieces are the library's in every case.
"""

from __future__ import annotations

import re

from tokenizers import Tokenizer

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = "¡-©«¬®-±´¶-¸»¿×÷–—‘-„•…€"
_UNUSUAL = re.compile(f"[^\\t\\n\\r -~{_LETTERS}{_MARKS}]")
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Lower-case words, single digits and runs of other marks; white space is dropped.
WORDS = re.compile(f"{_CONTRACTIONS}|[{_LETTERS}]+|[0-9]|[^\\s0-9{_LETTERS}]+")
#: Words, numbers and marks, each with the space before it; white space is kept.
SPACED = re.compile(f"{_CONTRACTIONS}| ?[{_LETTERS}]+| ?[0-9]+| ?[^\\s0-9{_LETTERS}]+|\\s+(?!\\S)|\\s+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in set(shown) else chr(next(hidden)) for b in range(256)]


def is_usual(text: str) -> bool:
    """Whether the compiled patterns split ``text`` as the tokenizers do."""
    return _UNUSUAL.search(text) is None


def special_splitter(tokenizer: Tokenizer) -> re.Pattern | None:
    """A pattern that finds the tokenizer's added tokens, or None if it has none."""
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None


def library_pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """The pieces of ``text`` by the library, in the alphabet of its vocabulary."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
