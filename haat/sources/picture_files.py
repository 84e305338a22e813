"""Folders of picture files: their true formats and sizes, and the pictures fitted for the image store.

Spark's image source decodes PNG, JPEG, GIF and BMP files in the JVM. Names and declared
types are never trusted. Pictures are made smaller in the task that decodes them, so
only fitted ones are stored or shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haat.functions import pictures, png
from haat.session import setting

# The code travels with each task, so executors need only pyarrow and numpy.
for module in (pictures, png, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

PICTURES_A_TASK = 100
LISTING_TASKS = 100
FITTED = "file string, width int, height int, out_width int, out_height int, pixels binary"


def spread_pictures(uploads: DataFrame) -> DataFrame:
    """Uploads over tasks by their number, since a file of a few bytes can hold millions of pixels."""
    return uploads.repartition(1 + uploads.count() // PICTURES_A_TASK, "upload_id")


def store_files(contents: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as a file of its own, in a folder ``name=<name>`` below ``folder``.

    A line feed follows the content, which no picture format minds. Each task moves its own
    files to their place, since the driver would move them one by one.
    """
    contents.select("name", F.col("content").cast("string").alias("value")).write.option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2).partitionBy("name").text(folder)


def name_in(file: str = "file"):
    """The name that ``store_files`` gave a file."""
    return F.regexp_extract(file, "/name=([^/]+)/", 1)


def files_below(spark: SparkSession, folder: str, source: str, **options: bool) -> DataFrame:
    """Every file below ``folder`` as ``source`` reads it.

    Folders may hold one file each, so that a listing task takes many of them; by default each gets its own.
    """
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS):
        return spark.read.format(source).options(recursiveFileLookup=True, **options).load(folder)


def whole_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` with its ``format``, null unless it is a picture file up to its end."""
    schema = StructType.fromDDL("file string, format string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formats = [pictures.whole_format(content.as_py()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(formats, pa.string())], ["file", "format"])

    return files_below(spark, folder, "binaryFile").select(F.col("_metadata.file_path").alias("file"), "content").mapInArrow(run, schema)


def fitted_pictures(spark: SparkSession, folder: str, max_width: int, max_height: int) -> DataFrame:
    """Every file below ``folder`` that decodes: its size, and its pixels inside the given box, never enlarged."""
    schema = StructType.fromDDL(FITTED)
    arrow = to_arrow_schema(schema)

    def fitted(file: str, width: int, height: int, channels: int, data: bytes) -> tuple:
        pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)
        size = png.fit_size(width, height, max_width, max_height)
        small = png.resize(pixels, *size)
        # The source gives blue first.
        small = small if channels == 1 else small[..., [2, 1, 0, 3][:channels]]
        return file, width, height, *size, small.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = fitted(*(column[at].as_py() for column in batch.columns))
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

    read = files_below(spark, folder, "image", dropInvalid=True, ignoreCorruptFiles=True)
    return read.select(F.col("_metadata.file_path").alias("file"), "image.width", "image.height", "image.nChannels",
                       "image.data").mapInArrow(run, schema)


def load_pictures(spark: SparkSession, folder: str, out: str, max_width: int = 800, max_height: int = 600) -> DataFrame:
    """Take in a folder of files: ``file, readable, format, width, height``, the last three null if not readable.

    The pictures are stored under ``out/fitted``, and files that are none, or not whole, are listed under
    ``out/unreadable``.
    """
    whole_formats(spark, folder).write.parquet(f"{out}/formats")
    formats = spark.read.parquet(f"{out}/formats")
    fitted_pictures(spark, folder, max_width, max_height).join(
        formats.filter("format IS NOT NULL"), "file", "left_semi").write.parquet(f"{out}/fitted")
    sizes = spark.read.parquet(f"{out}/fitted").select("file", "width", "height")
    files = formats.join(sizes, "file", "left").withColumn("readable", F.col("width").isNotNull()).select(
        "file", "readable", F.when(F.col("readable"), F.col("format")).alias("format"), "width", "height")
    files.filter("NOT readable").select("file").write.parquet(f"{out}/unreadable")
    return files
