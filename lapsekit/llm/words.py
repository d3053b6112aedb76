"""Words of UTF-8 texts as numbers, for vectorised work inside tasks."""

from __future__ import annotations

from zlib import crc32

import numpy as np

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Lower-cases ASCII letters and turns ASCII punctuation into spaces.
_PLAIN = bytes.maketrans(_UPPER + _MARKS, _LOWER + b" " * len(_MARKS))


def plain_words(text: bytes) -> list[bytes]:
    """Words without case and punctuation (of ASCII; other bytes stay as they are)."""
    return text.translate(_PLAIN).split()


def hashed(words: list[bytes]) -> np.ndarray:
    """CRC-32 of every word."""
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits spread, so that any of them can pick a slot."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
