"""What the text operators share: words, stored intermediate tables, id folds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.config import new_run_dir

#: A word is a run of anything but ASCII white space (space and tab to return).
#: ``bytes.split()`` cuts UTF-8 text at exactly these characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later steps read the files instead of running ``df`` again, and the files
    outlive any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(id_col: str, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``; a null id counts as ''."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % F.lit(folds)


def in_parts(texts: pa.Array, chars: int) -> Iterator[pa.Array]:
    """Consecutive texts in arrays of bounded length, nulls as empty texts; a longer
    text comes alone."""
    texts = texts.fill_null("")
    start = size = 0
    for end, length in enumerate(pc.utf8_length(texts).to_pylist()):
        if start < end and size + length > chars:
            yield texts[start:end]
            start, size = end, 0
        size += length
    yield texts[start:]
