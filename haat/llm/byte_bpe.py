"""Byte-level BPE encoding and decoding by tree reduction.

Encodings of byte strings form a monoid: two neighbours join into the encoding of
their concatenation. A pre-token is therefore halved down to single bytes and joined
on the way up. Joining encodes a window around the seam again and widens it until the
tokens outside provably stay as they are: a sequence of tokens is the encoding of its
bytes exactly when every two neighbours in it are the encoding of theirs. Decoding
concatenates the tokens' bytes, which is associative as well.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from haat.llm.text import ROWS_AT_ONCE, map_texts, read_table

# The split pattern that belongs to the rank files; each match is encoded by itself.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Stretches of up to this many bytes are encoded once and remembered.
SHORT = 6


def read_ranks(rank_file: str) -> bytes:
    """The stored lines of a rank file, as they are sent to the tasks."""
    with open(rank_file, "rb") as file:
        return file.read()


def parse_ranks(stored: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, stored.splitlines())}


class ByteEncoder(dict):
    """Ids of pre-tokens as stored 32-bit integers, found by tree reduction when first looked up.

    Pre-tokens, pairs of tokens and short stretches are each remembered up to about
    ``limit`` characters and then forgotten, so memory stays bounded on any corpus.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 8_000_000):
        super().__init__()
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.pairs, self.stretches, self.limit, self.held = {}, {}, limit, 0

    def __missing__(self, part: str) -> bytes:
        if self.held > self.limit:
            self.clear()
            self.held = 0
        self.held += len(part)
        ids = self[part] = np.array(self.encode(part.encode()), np.int32).tobytes()
        return ids

    def encode(self, data: bytes) -> list[int]:
        """The ids of one pre-token; one that is a vocabulary entry as a whole is that entry."""
        return [self.ranks[data]] if data in self.ranks else self.reduce(data)

    def reduce(self, data: bytes) -> list[int]:
        """The encoding of both halves, joined; short stretches recur in many words and are remembered."""
        ids = self.stretches.get(data)
        if ids is None:
            half = len(data) // 2
            ids = self.join(self.reduce(data[:half]), self.reduce(data[half:])) if half else [self.ranks[data]]
            if len(data) <= SHORT:
                if len(self.stretches) > self.limit // SHORT:
                    self.stretches.clear()
                self.stretches[data] = ids
        return ids

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of two neighbouring encodings."""
        last, first = left[-1], right[0]
        window = self.pair(last, first)
        if window == [last, first]:
            return left + right
        reach = 1
        while not ((reach >= len(left) or self.apart(left[-reach - 1], window[0]))
                   and (reach >= len(right) or self.apart(window[-1], right[reach]))):
            reach *= 2
            window = self.merge(b"".join(map(self.tokens.__getitem__, left[-reach:] + right[:reach])))
        return left[:-reach] + window + right[reach:]

    def pair(self, first: int, second: int) -> list[int]:
        """The encoding of two tokens' bytes."""
        found = self.pairs.get((first, second))
        if found is None:
            if len(self.pairs) > self.limit // SHORT:
                self.pairs.clear()
            found = self.pairs[first, second] = self.merge(self.tokens[first] + self.tokens[second])
        return found

    def apart(self, first: int, second: int) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        return self.pair(first, second) == [first, second]

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbours of the lowest rank, leftmost first, until none is left to merge."""
        end, rank_of = len(data), self.ranks.get
        after = list(range(1, end + 1))  # where the part that starts here ends; 0 once merged into another
        before = list(range(-1, end))
        heap = [(rank, at, at + 2) for at in range(end - 1) if (rank := rank_of(data[at:at + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, stop = heapq.heappop(heap)
            middle = after[at]
            if not middle or middle >= end or after[middle] != stop:
                continue  # one of the two has been merged since
            after[at], after[middle] = stop, 0
            before[stop] = at
            if stop < end and (rank := rank_of(data[at:after[stop]])) is not None:
                heapq.heappush(heap, (rank, at, after[stop]))
            if at and (rank := rank_of(data[before[at]:stop])) is not None:
                heapq.heappush(heap, (rank, before[at], stop))
        ids, at = [], 0
        while at < end:
            ids.append(self.ranks[data[at:after[at]]])
            at = after[at]
        return ids


@lru_cache(maxsize=1)
def encoder(stored: bytes) -> ByteEncoder:
    """One encoder per worker, kept from task to task."""
    return ByteEncoder(parse_ranks(stored))


def encode_texts(df: DataFrame, rank_file: str) -> DataFrame:
    """Add ``ids``, the tokens of every row's whole text; ``text`` itself is left out.

    A null text counts as empty and has no ids. Repeated rows and null ids of
    documents stay row for row. Strings that look like special tokens are
    ordinary text. What counts as a letter or digit follows the Unicode version
    of the installed regex module.
    """
    stored = read_ranks(rank_file)

    def start():
        parts, known = regex.compile(SPLIT_PATTERN).findall, encoder(stored)
        return lambda texts: ((np.frombuffer(b"".join(map(known.__getitem__, parts(text))), np.int32),) for text in texts)

    return map_texts(df.drop("ids"), "ids array<int>", start)


def decode_ids(df: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens in ``ids`` stand for; null ids give null.

    The result is bytes because ids cut from a longer text may end inside a character.
    """
    stored = read_ranks(rank_file)
    df = df.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted((rank, token) for token, rank in parse_ranks(stored).items())
        table = pa.array([token for _, token in tokens], pa.binary())
        places = np.full(tokens[-1][0] + 1, -1)
        places[[rank for rank, _ in tokens]] = np.arange(len(tokens))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = part.column(part.schema.get_field_index("ids"))
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
                found = table.take(pa.array(places[ids.flatten().to_numpy()]))
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), b"")
                yield pa.RecordBatch.from_arrays([*part.columns, pc.if_else(ids.is_null(), None, joined)],
                                                 [*part.schema.names, "decoded"])

    return df.mapInArrow(run, StructType([*df.schema, StructField("decoded", BinaryType())]))


def document_byte_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the text read back from them."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(docs, rank_file), rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
