"""Words of a text as used for phrase matching: letters a-z in lower case, digits and all non-ASCII."""

from __future__ import annotations

import re

#: For each byte of UTF-8 text: A-Z lower-cased, other ASCII signs turned into spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")


def folded(text: str | None) -> bytes:
    """The text in UTF-8, folded; as long as the text's own UTF-8 form."""
    return (text or "").encode("utf-8", "replace").translate(FOLD)


def spaced(text: str | None) -> str:
    """The words with one space before, between and after them, one character a byte; '' without words."""
    words = folded(text).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


def word_spans(text: str) -> list[tuple[int, int]]:
    """Where each word stands in ``text``, in code points."""
    raw = folded(text)
    spans = [m.span() for m in WORD.finditer(raw)]
    if len(raw) == len(text):
        return spans
    width, chars, done = text.encode("utf-8", "replace"), 0, 0
    out = []
    for start, end in spans:
        chars += len(width[done:start].decode())
        first = chars
        chars += len(width[start:end].decode())
        out.append((first, chars))
        done = end
    return out
