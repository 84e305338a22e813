"""Shared pieces of the corpus operators: table reads, per-text Arrow maps, word memos, written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from haat.session import work_dir

ROWS_AT_ONCE = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once in the session's shared work folder and read back.

    Later uses read the stored rows, so they agree with each other and survive
    the loss of any executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _columns(rows: Iterable[tuple], schema: pa.Schema) -> list[pa.Array]:
    values = list(zip(*rows)) or [()] * len(schema)
    return [pa.array(column, field.type) for column, field in zip(values, schema)]


def map_rows(df: DataFrame, schema: str, start: Callable[[], Callable[[list[dict]], Iterable[tuple]]]) -> DataFrame:
    """Turn small blocks of rows into any number of rows of ``schema`` with a Python function.

    ``start`` runs once per task and returns the function, which takes a block of
    at most ``ROWS_AT_ONCE`` rows and yields tuples.
    """
    struct: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = work(batch.slice(at, ROWS_AT_ONCE).to_pylist())
                yield pa.RecordBatch.from_arrays(_columns(rows, arrow), schema=arrow)

    return df.mapInArrow(run, struct)


def map_texts(df: DataFrame, added: str, start: Callable[[], Callable[[list[str]], Iterable[tuple]]],
              keep_text: bool = False) -> DataFrame:
    """Add the columns ``added``, computed from the column ``text`` by a Python function.

    ``start`` runs once per task and returns the function, which takes a block of
    texts, null as the empty text, and yields one tuple for each. All other columns
    pass through as they are; ``text`` itself does so with ``keep_text``.
    """
    struct: StructType = _parse_datatype_string(added)
    arrow = to_arrow_schema(struct)
    kept = [field for field in df.schema if keep_text or field.name != "text"]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                new = _columns(work([text or "" for text in part.column("text").to_pylist()]), arrow)
                yield pa.RecordBatch.from_arrays([*map(part.column, names), *new], names + arrow.names)

    return df.mapInArrow(run, StructType(kept + struct.fields))


class WordMemo(dict):
    """Encodings of the words seen so far, learned a block at a time.

    ``encode`` turns a list of words into a list of values. The memo is emptied
    before it would hold more than ``limit`` characters of words, so memory
    stays bounded however many different words a corpus has.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 8_000_000):
        super().__init__()
        self.encode, self.limit, self.held = encode, limit, 0

    def learn(self, words: set[str]) -> None:
        """Make sure that every one of ``words`` can be looked up."""
        if self.held > self.limit:
            self.clear()
            self.held = 0
        new = [word for word in words if word not in self]
        self.held += sum(map(len, new))
        self.update(zip(new, self.encode(new)))


def row_key(df: DataFrame) -> Column:
    """128 bits of hashes over all columns of a row: equal for repeated rows only."""
    columns = [df[column] for column in df.columns]
    return F.struct(F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low"))


def with_row_ids(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` under ids that sort by doc_id, null last, and name the whole row."""
    return docs.select(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", row_key(docs).alias("row"))
                       .alias("doc_id"), "text")


def take_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in the column ``row``, one for each, with the other columns of ``rows``.

    Each stands as a struct in the column ``whole``, so its own columns may have any names.
    """
    keyed = docs.select(F.struct("*").alias("whole"), row_key(docs).alias("row"))
    return keyed.join(rows, "row").dropDuplicates(["row"]).drop("row")


def plain_text(name: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))
