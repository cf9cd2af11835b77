"""Recursive character splitting of one text into overlapping passages.

The text is split on the first separator it contains, each separator kept at
the start of the piece that follows it. Consecutive pieces are packed
greedily while a passage stays within ``size`` characters; when the next piece
would overflow, the passage is emitted (stripped) and pieces are dropped from
its front until what remains is at most ``overlap`` long and the next piece
fits. A piece of ``size`` characters or more flushes the current run and is
split again with the remaining separators. Empty passages are dropped.

This is plain Python over one string; ``retrieval.chunk_documents`` runs it on
the executors over Arrow batches of documents.
"""

from __future__ import annotations

import re
from collections.abc import Sequence


def _split_keep(text: str, sep: str) -> list[str]:
    """Split on ``sep`` (a literal), keeping it at the start of the following piece."""
    if sep == "":
        return list(text)
    parts = re.split(f"({re.escape(sep)})", text)
    pieces = [parts[0]]
    for i in range(1, len(parts), 2):
        pieces.append(parts[i] + parts[i + 1])
    return [p for p in pieces if p != ""]


def _pack(pieces: Sequence[str], size: int, overlap: int) -> list[str]:
    """Greedily pack pieces into passages of at most ``size`` characters with whole-piece overlap."""
    out: list[str] = []
    run: list[str] = []
    total = 0
    for piece in pieces:
        n = len(piece)
        if run and total + n > size:
            passage = "".join(run).strip()
            if passage:
                out.append(passage)
            while run and (total > overlap or total + n > size):
                total -= len(run[0])
                run.pop(0)
        run.append(piece)
        total += n
    passage = "".join(run).strip()
    if passage:
        out.append(passage)
    return out


def chunk_text(text: str | None, size: int = 500, overlap: int = 80, separators: Sequence[str] = ("\n\n", "\n", ". ", " ", "")) -> list[str]:
    """Passages of ``text`` in order; none for an empty or missing text."""
    if not text:
        return []
    seps = list(separators)
    chosen, rest = seps[-1], []
    for i, sep in enumerate(seps):
        if sep == "" or sep in text:
            chosen, rest = sep, seps[i + 1 :]
            break
    out: list[str] = []
    small: list[str] = []
    for piece in _split_keep(text, chosen):
        if len(piece) < size:
            small.append(piece)
            continue
        if small:
            out.extend(_pack(small, size, overlap))
            small = []
        if rest:
            out.extend(chunk_text(piece, size, overlap, rest))
        else:
            out.append(piece)
    if small:
        out.extend(_pack(small, size, overlap))
    return out
