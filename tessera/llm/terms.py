"""Terms of texts: runs of characters that a separator table does not take, A-Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 1 << 20


def separators(kept: str) -> bytes:
    """A byte table that lower-cases A-Z and blanks every ASCII character outside ``kept``.

    ``kept`` names ASCII characters in lower case; characters beyond ASCII always stay.
    """
    table = bytearray(range(256))
    for code in range(128):
        letter = chr(code).lower()
        table[code] = ord(letter) if letter in kept else 0x20
    return bytes(table)


LETTERS = separators("abcdefghijklmnopqrstuvwxyz")
LETTERS_DIGITS = separators("abcdefghijklmnopqrstuvwxyz0123456789")


def terms(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of a bounded number of bytes.

    No term is cut: a list ends at the first separator beyond its size.
    """
    text = text or b""
    start = 0
    while start < len(text):
        piece = text[start:start + PIECE_BYTES].translate(table)
        start += PIECE_BYTES
        while start < len(text) and not piece.endswith(b" "):
            more = text[start:start + PIECE_BYTES].translate(table)
            end = more.find(b" ") + 1 or len(more)
            piece, start = piece + more[:end], start + end
        yield piece.split()
