"""Recursive, overlapping text splitter.

The splitter is inherently sequential inside one document, so it is a small
pure-Python helper that Spark runs per row (see ``operators.chunking``).

Rules (lengths are in code points):

1. Take the first separator that occurs in the text; '' means single
   characters.
2. Split on it literally; each separator stays at the start of the following
   piece; empty pieces are dropped.
3. Pack consecutive pieces shorter than ``size`` greedily. When the next piece
   would push the buffer over ``size``, emit the buffer, then drop pieces from
   its front until it is at most ``overlap`` long and the next piece fits.
4. A piece of ``size`` or more flushes the buffer and is split again with the
   separators after the one used (or kept whole when none remain).
5. Strip whitespace from every chunk and drop empty ones.
"""

from __future__ import annotations

from collections import deque

# Separators for whole documents: page marker with its line breaks, the bare
# page marker, paragraph, line, word, character.
DOCUMENT_SEPARATORS = ["\n== page ==\n", "== page ==", "\n\n", "\n", " ", ""]

# Separators for single pages: paragraph, line, word, comma, character.
PAGE_SEPARATORS = ["\n\n", "\n", " ", ", ", ""]

PAGE_MARKER = "\n== page ==\n"


def _pieces(text: str, sep: str) -> list[str]:
    if sep == "":
        return list(text)
    parts = text.split(sep)
    out = [parts[0]] if parts[0] else []
    out.extend(sep + p for p in parts[1:])
    return out


def _pack(pieces: list[str], size: int, overlap: int, out: list[str]) -> None:
    window: deque[str] = deque()
    total = 0
    for piece in pieces:
        n = len(piece)
        if total + n > size and window:
            out.append("".join(window))
            while window and (total > overlap or total + n > size):
                total -= len(window.popleft())
        window.append(piece)
        total += n
    if window:
        out.append("".join(window))


def _split(text: str, separators: list[str], size: int, overlap: int, out: list[str]) -> None:
    sep, rest = separators[-1], []
    for i, candidate in enumerate(separators):
        if candidate == "":
            sep, rest = "", []
            break
        if candidate in text:
            sep, rest = candidate, separators[i + 1:]
            break
    run: list[str] = []
    for piece in _pieces(text, sep):
        if len(piece) < size:
            run.append(piece)
            continue
        if run:
            _pack(run, size, overlap, out)
            run = []
        if rest:
            _split(piece, rest, size, overlap, out)
        else:
            out.append(piece)
    if run:
        _pack(run, size, overlap, out)


def split_text(text: str | None, size: int = 2000, overlap: int = 200,
               separators: list[str] | None = None) -> list[str]:
    """Chunks of ``text`` by the rules in the module docstring."""
    if text is None:
        return []
    if size < 1 or overlap < 0:
        raise ValueError("size must be positive and overlap non-negative")
    raw: list[str] = []
    _split(text, list(separators or DOCUMENT_SEPARATORS), size, overlap, raw)
    chunks = []
    for chunk in raw:
        stripped = chunk.strip()
        if stripped:
            chunks.append(stripped)
    return chunks
