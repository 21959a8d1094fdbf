"""Image files give the same pixels whichever way they are decoded."""

from __future__ import annotations

import random
import struct
import zlib
from pathlib import Path

import pytest

from roadwatch.sources.media import read_images

#: Channels by PNG colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _chunk(kind, data):
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def _png(rng, colour, filters, height=6, width=5, depth=8, before=b"", keep=None):
    """A made-up PNG of random bytes, its rows stored with ``filters`` in turn."""
    size = width * CHANNELS[colour] * depth // 8
    rows = b"".join(bytes([filters[y % len(filters)]]) + rng.randbytes(size) for y in range(height))
    packed = zlib.compress(rows)[:keep]
    header = _chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, 0))
    pixels = _chunk(b"IDAT", packed[:30]) + _chunk(b"IDAT", packed[30:])
    return b"\x89PNG\r\n\x1a\n" + header + before + pixels + _chunk(b"IEND", b"")


@pytest.fixture()
def uploads(tmp_path):
    """Made-up uploads: usual and rare layouts, names to escape, hidden and damaged files."""
    rng = random.Random(5)
    files = {f"usual/{c}_{'_'.join(map(str, f))}.png": _png(rng, c, f) for c in (0, 2, 6) for f in ([0], [1], [2], [3], [4], [4, 0, 3, 1, 2])}
    files |= {f"usual/deep/high{c}.png": _png(rng, c, [4, 3], height=9, width=2) for c in (0, 2, 6)}
    files |= {f"rare/sixteen{c}.png": _png(rng, c, [1], depth=16) for c in (0, 2, 6)}
    files |= {
        "rare/palette é #1%.png": _png(rng, 3, [0], before=_chunk(b"PLTE", rng.randbytes(768))),
        "rare/see_through.png": _png(rng, 2, [0], before=_chunk(b"tRNS", b"\0\1\0\2\0\3")),
        "rare/gray_opacity.png": _png(rng, 4, [2]),
        "odd name é [1]%.png": _png(rng, 2, [0], before=_chunk(b"gAMA", struct.pack(">I", 45455))),
        "by_content.jpg": _png(rng, 2, [0]),
        ".hidden.png": _png(rng, 2, [0]),
        "_hidden/image.png": _png(rng, 2, [0]),
        "damaged/short.png": _png(rng, 2, [0], keep=40),
        "damaged/filter.png": _png(rng, 2, [9]),
        "damaged/text.png": b"no image",
    }
    for name, content in files.items():
        place = Path(tmp_path, name)
        place.parent.mkdir(parents=True, exist_ok=True)
        place.write_bytes(content)
    return str(tmp_path)


def test_every_layout_decodes_as_by_the_image_source(spark, uploads):
    source = spark.read.format("image").option("recursiveFileLookup", True).load(uploads)
    rows = lambda df: sorted((tuple(r) for r in df.select("image.*").collect()), key=lambda r: r[0])
    found = read_images(spark, uploads)
    assert rows(found) == rows(source)
    assert found.where("media_id = image.origin").count() == source.count() == 32
    assert found.where("image.height = -1").count() == 3


def test_small_files_are_not_scanned_one_by_one(spark, tmp_path):
    rng = random.Random(6)
    for i in range(20):
        (tmp_path / f"{i}.png").write_bytes(_png(rng, 2, [0]))
    frames = read_images(spark, str(tmp_path))
    assert frames.count() == 20
    assert not [name for name in frames.inputFiles() if name.endswith(".png")]


def test_a_folder_without_images_gives_no_rows(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("none here")
    assert read_images(spark, str(tmp_path)).collect() == []
