"""Words of a text, by byte tables."""

from __future__ import annotations

#: ASCII letters lower-cased, digits and all non-ASCII bytes kept, the rest blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(WORD_BYTES).split()
