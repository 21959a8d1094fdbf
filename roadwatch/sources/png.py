"""Decoding PNG files of the usual layout, many at once.

That is eight bits a channel, not interlaced, in gray, colour, or colour with
transparency, without a palette or colour profile.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

#: Channels and OpenCV type by PNG colour type.
CHANNELS = {0: (1, 0), 2: (3, 16), 6: (4, 24)}

#: Parts before the pixels that don't change them.
NEUTRAL = {b"IHDR", b"sRGB", b"gAMA", b"cHRM", b"pHYs", b"tEXt", b"tIME"}


class Lines(NamedTuple):
    """An image's rows as PNG stores them, each after the number of its filter."""

    height: int
    width: int
    colour: int
    data: bytes


def layout(head: bytes) -> tuple[int, int, int, int] | None:
    """Height, width, colour type and where the pixels begin; ``None`` for other layouts."""
    if head[:8] != SIGNATURE or head[12:16] != b"IHDR" or len(head) < 33:
        return None
    width, height, depth, colour, *rest = struct.unpack_from(">IIBBBBB", head, 16)
    if depth != 8 or colour not in CHANNELS or any(rest) or not 0 < width * height * CHANNELS[colour][0] < 10**9:
        return None
    at = 8
    while head[at + 4 : at + 8] in NEUTRAL:
        at += 12 + int.from_bytes(head[at : at + 4])
    return (height, width, colour, at) if head[at + 4 : at + 8] == b"IDAT" else None


def lines(content: bytes) -> Lines | None:
    """The stored rows of an image; ``None`` if they aren't whole."""
    found = layout(content)
    if not found:
        return None
    height, width, colour, at = found
    parts = []
    while content[at + 4 : at + 8] == b"IDAT":
        size = int.from_bytes(content[at : at + 4])
        parts.append(content[at + 8 : at + 8 + size])
        at += 12 + size
    size = height * (1 + width * CHANNELS[colour][0])
    try:
        data = zlib.decompressobj().decompress(b"".join(parts), size)
    except zlib.error:
        return None
    return Lines(height, width, colour, data) if len(data) == size and max(data[:: size // height]) <= 4 else None


def _unfiltered(filters: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Pixels (image, row, column, channel) from the ``stored`` differences to their neighbours.

    A pixel needs those to its left, above it and above left, so all pixels of a
    diagonal are found together.
    """
    if not filters.any():
        return stored
    n, height, width, channels = stored.shape
    found = np.zeros((n, height + 1, width + 1, channels), np.uint8)
    for d in range(height + width - 1):
        y = np.arange(max(0, d - width + 1), min(height, d + 1))
        x = d - y
        left, up, corner = (found[:, r, c].astype(np.int16) for r, c in ((y + 1, x), (y, x + 1), (y, x)))
        by_left, by_up, by_both = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((by_left <= by_up) & (by_left <= by_both), left, np.where(by_up <= by_both, up, corner))
        guess = np.choose(filters[:, y, None], [np.int16(0), left, up, (left + up) >> 1, nearest])
        found[:, y + 1, x + 1] = stored[:, y, x] + guess.astype(np.uint8)
    return found[:, 1:, 1:]


def pixels(images: list[Lines | None]) -> list[tuple[int, int, int, int, bytes] | None]:
    """Height, width, channels, OpenCV type and pixels (gray; blue, green, red; or these and
    opacity) of each image, ``None`` for ``None``.  Images of one size are decoded together."""
    alike = defaultdict(list)
    for i, image in enumerate(images):
        if image:
            alike[image[:3]].append(i)
    found: list[tuple[int, int, int, int, bytes] | None] = [None] * len(images)
    for (height, width, colour), places in alike.items():
        channels, kind = CHANNELS[colour]
        rows = np.frombuffer(b"".join(images[i].data for i in places), np.uint8).reshape(len(places), height, -1)
        decoded = _unfiltered(rows[:, :, 0], rows[:, :, 1:].reshape(len(places), height, width, channels))
        if channels > 1:
            decoded = decoded[..., [2, 1, 0, 3][:channels]]
        for i, image in zip(places, decoded, strict=True):
            found[i] = (height, width, channels, kind, image.tobytes())
    return found
