"""Words of a text: runs of letters and digits, A to Z in lower case."""

from __future__ import annotations

# Lower-cases A-Z and turns every other ASCII character except a-z and 0-9 into a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words in UTF-8. All characters beyond ASCII count as letters; NULL has no words."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()
