"""Lossless decoding of text files, so that distinct byte sequences never decode to the same string."""

from __future__ import annotations

import re
from contextlib import suppress

from twinledger.functions.text import CONTROL_WHITESPACE

# Undecodable bytes are escaped as the 256 private-use characters starting at this code point.
BYTE_ESCAPE_BASE = 0x10FE00

_BYTE_ESCAPE_RANGE = f"{chr(BYTE_ESCAPE_BASE)}-{chr(BYTE_ESCAPE_BASE + 255)}"
_BYTE_ESCAPE_PATTERN = re.compile(f"([{_BYTE_ESCAPE_RANGE}])")
_RESERVED_CHAR_PATTERN = re.compile(rf"[{_BYTE_ESCAPE_RANGE}\udc80-\udcff]")


class Charset:
    """A character set identified by its Python codec name, such as ``utf-8``, ``latin-1`` or the EBCDIC ``cp037``.

    Files are split into lines before decoding, so character sets with multi-byte whitespace are rejected.
    """

    def __init__(self, name: str):
        try:
            self.line_break = "\n".encode(name)
            self.white_space = f" {CONTROL_WHITESPACE}".encode(name)
        except LookupError as error:
            raise ValueError(f"{name!r} is not a character set") from error
        if len(self.white_space) != 1 + len(CONTROL_WHITESPACE):
            raise ValueError(
                f"files in {name} cannot be split into lines by their bytes"
            )
        self.name = name

    def decode(self, data: bytes) -> str | None:
        """Decode the bytes, or return ``None`` if they are invalid in this character set."""
        with suppress(UnicodeError):
            return data.decode(self.name)
        return None

    def decode_uniquely(self, data: bytes) -> str | None:
        """Decode the bytes, or return ``None`` if they do not round-trip or the text could collide with `mark` escapes."""
        text = self._reversibly(data, "strict")
        return (
            text
            if text is None or text.isascii() or not _RESERVED_CHAR_PATTERN.search(text)
            else None
        )

    def mark(self, data: bytes) -> str:
        """Decode arbitrary bytes, escaping each byte that cannot be decoded losslessly as a private-use character."""
        text = self._reversibly(data, "surrogateescape")
        if text is None:
            return _escape_bytes(data)
        return _RESERVED_CHAR_PATTERN.sub(
            lambda match: _escape_bytes(match[0].encode(self.name, "surrogateescape")),
            text,
        )

    def unmark(self, text: str) -> bytes:
        """Restore the original bytes from text produced by `mark`."""
        return b"".join(
            bytes([ord(part) - BYTE_ESCAPE_BASE]) if i % 2 else part.encode(self.name)
            for i, part in enumerate(_BYTE_ESCAPE_PATTERN.split(text))
        )

    def _reversibly(self, data: bytes, errors: str) -> str | None:
        """Decode only if the bytes round-trip, since some character sets have several encodings of one character."""
        with suppress(UnicodeError):
            text = data.decode(self.name, errors)
            return text if text.encode(self.name, errors) == data else None
        return None


def _escape_bytes(data: bytes) -> str:
    return "".join(chr(BYTE_ESCAPE_BASE + byte) for byte in data)


UTF8 = Charset("utf-8")
