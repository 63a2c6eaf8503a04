"""Words of whole texts as lists of UTF-8 byte strings, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

CHUNK_BYTES = 1 << 20


def letter_table(parts_of_words: str) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and turns every ASCII character
    outside ``parts_of_words`` into a space; all other characters stay."""
    kept = parts_of_words.encode()
    return bytes(b if b > 127 or b in kept else 32 for b in (c + 32 if 65 <= c <= 90 else c for c in range(256)))


#: Terms are runs of digits, letters and characters outside ASCII.
TERMS = letter_table("0123456789abcdefghijklmnopqrstuvwxyz")
#: Words are whatever stands between white space.
WORDS = letter_table("".join(chr(c) for c in range(128) if c not in (9, 10, 11, 12, 13, 32)))


def word_chunks(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, about a megabyte of text at a time."""
    text = text.translate(table)
    at = 0
    while at < len(text):
        cut = text.find(b" ", at + CHUNK_BYTES)
        cut = len(text) if cut < 0 else cut
        yield text[at:cut].split()
        at = cut
