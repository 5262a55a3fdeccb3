"""The printable signs that stand for bytes in the vocabularies of byte-level tokenizers."""

from __future__ import annotations


def byte_signs() -> dict[str, int]:
    """The byte of each sign: itself for printable Latin-1 characters, and those from U+0100 on for the rest, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
