"""Camera images as Spark image rows."""

from __future__ import annotations

import re
from collections.abc import Iterator
from fnmatch import fnmatch
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.config import new_run_dir
from roadwatch.schema import IMAGE_TYPE
from roadwatch.sources import png
from roadwatch.sources.sinks import stored

IMAGE_NAMES = ("*.jpg", "*.jpeg", "*.png")

#: Bytes of a file in which its pixels must begin for it to be decoded here.
HEAD_BYTES = 1 << 16

#: An Arrow batch of decoded images has at most so many, and ends once they have so many bytes.
BATCH_IMAGES, BATCH_BYTES = 1024, 8 << 20

#: A task decodes about so many bytes of files, or so many files.
TASK_BYTES, TASK_FILES = 128 << 20, 50_000

DECODED = "origin string, height int, width int, nChannels int, mode int, data binary"


def _uri(path: str) -> str:
    return (path if "://" in path or path.startswith("file:") else f"file://{path}").rstrip("/")


def _is_hidden(path: str) -> bool:
    """Whether Spark's scans pass over a file, given its path below the scanned folder."""
    return any(name.startswith(".") or name.startswith("_") and "=" not in name for name in path.split("/"))


def _image_files(spark: SparkSession, uri: str) -> DataFrame:
    """``path`` and ``size`` of each image file under ``uri``.

    The folders directly under ``uri`` are listed in tasks.
    """
    store, root = fs.FileSystem.from_uri(uri)
    inside = store.get_file_info(fs.FileSelector(root))
    folders = [(root, False), *((info.path, True) for info in inside if info.type == fs.FileType.Directory)]

    def listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                files = [
                    f for f in store.get_file_info(fs.FileSelector(row["folder"], recursive=row["below"]))
                    if f.type == fs.FileType.File and any(fnmatch(f.base_name, n) for n in IMAGE_NAMES)
                    and not _is_hidden(f.path.removeprefix(root).strip("/"))
                ]
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([f.path for f in files], pa.string()),
                    "size": pa.array([f.size for f in files], pa.int64()),
                })

    tasks = spark.sparkContext.defaultParallelism
    listed = spark.createDataFrame(folders, "folder string, below boolean").repartition(tasks)
    return listed.mapInArrow(listing, "path string, size long").repartition(tasks)


def _sort_files(files: DataFrame, uri: str, copies: str) -> DataFrame:
    """``files`` with their ``kind``: ``png`` for those that :mod:`~roadwatch.sources.png` decodes
    and empty ones, ``jpeg`` by name, ``other`` for the rest, which are copied to ``copies``."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        target, top = fs.FileSystem.from_uri(copies)

        def kind(path: str, size: int) -> str:
            if not size:
                return "png"
            if not path.endswith(".png"):
                return "jpeg"
            with store.open_input_file(path) as file:
                if png.layout(file.read(HEAD_BYTES)):
                    return "png"
                file.seek(0)
                copy = f"{top}/{path.removeprefix(root).strip('/')}"
                target.create_dir(copy.rpartition("/")[0])
                with target.open_output_stream(copy) as out:
                    while part := file.read(BATCH_BYTES):
                        out.write(part)
            return "other"

        for batch in batches:
            kinds = [kind(row["path"], row["size"]) for row in batch.to_pylist()]
            yield batch.append_column("kind", pa.array(kinds, pa.string()))

    return files.mapInArrow(sort, "path string, size long, kind string")


def _decode_png(files: DataFrame, uri: str) -> DataFrame:
    """The image of each file that is empty or has a layout known to :mod:`~roadwatch.sources.png`."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        prefix = uri.removesuffix(root)

        def images(paths: list[str], lines: list[png.Lines | None]) -> pa.RecordBatch:
            rows = [
                (f"{prefix}{_escaped(path)}", *(image or (-1, -1, -1, -1, b"")))
                for path, image in zip(paths, png.pixels(lines), strict=True)
            ]
            types = [pa.string(), *[pa.int32()] * 4, pa.binary()]
            names = ["origin", "height", "width", "nChannels", "mode", "data"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

        for batch in batches:
            paths, lines, held = [], [], 0
            for row in batch.to_pylist():
                content = b""
                if row["size"]:
                    with store.open_input_file(row["path"]) as file:
                        content = file.read()
                paths.append(row["path"])
                lines.append(png.lines(content))
                held += len(lines[-1].data) if lines[-1] else 0
                if len(paths) == BATCH_IMAGES or held >= BATCH_BYTES:
                    yield images(paths, lines)
                    paths, lines, held = [], [], 0
            if paths:
                yield images(paths, lines)

    return files.select("path", "size").mapInArrow(decode, DECODED)


def _escaped(path: str) -> str:
    """``path`` as it stands in the ``origin`` of Spark's image source."""
    return re.sub(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\xa0]', lambda m: quote(m[0]), path)


def _spark_images(spark: SparkSession, path: str, names: str) -> DataFrame:
    return (
        spark.read.format("image")
        .option("dropInvalid", False)
        .option("pathGlobFilter", names)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("image.*")
    )


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Decode the JPEG and PNG files under ``path`` to BGR image structs.

    Files that fail to decode, empty ones included, are kept with height, width and
    channels -1 so that ``frame_inventory`` can report them.  The rows get the frame layout
    used everywhere else: ``media_id`` (the file path) and ``frame_idx`` 0.

    Spark's image source takes some milliseconds for each file, however small.  So the usual
    PNG files are decoded in Arrow batches, and only JPEG and rarer PNG files are left to it.
    The files are listed and sorted when this is called, and decoded when the rows are used.
    """
    uri, copies = _uri(path), new_run_dir(spark, "images")
    files = stored(_sort_files(_image_files(spark, uri), uri, _uri(copies)), "image_files")
    kinds = {r["kind"]: r for r in files.groupBy("kind").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}

    tasks = spark.sparkContext.defaultParallelism
    if "png" in kinds:
        tasks = max(tasks, kinds["png"]["size"] // TASK_BYTES, kinds["png"]["n"] // TASK_FILES)
    images = _decode_png(files.where("kind = 'png'").repartition(tasks), uri)
    if "jpeg" in kinds:
        images = images.unionByName(_spark_images(spark, path, "*.{jpg,jpeg}"))
    if "other" in kinds:
        _, root = fs.FileSystem.from_uri(uri)
        place = F.substring_index("origin", copies.rpartition("/")[2], -1)
        origin = F.concat(F.lit(uri.removesuffix(root) + _escaped(root)), place)
        images = images.unionByName(_spark_images(spark, copies, "*.png").withColumn("origin", origin))
    return images.select(
        F.col("origin").alias("media_id"),
        F.lit(0).cast("bigint").alias("frame_idx"),
        F.struct("origin", "height", "width", "nChannels", "mode", "data").cast(IMAGE_TYPE).alias("image"),
    )
