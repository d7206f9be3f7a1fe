"""Words of a text as bytes, for code that runs inside Arrow batches."""

from __future__ import annotations

_WORD_BYTES = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
#: Letters A-Z become lower case; other ASCII signs than letters and digits become spaces.
PLAIN = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD_BYTES else 0x20 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(PLAIN).split()


def spaced_words(text: str | None) -> list[bytes]:
    """What stands between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()
