"""Packing of tokenized documents into sequences of a fixed length, with minimum bin slack.

Only lengths matter for packing, and there are at most as many lengths as a sequence
has tokens. The plan is therefore made on the histogram of lengths, whose size does
not depend on the corpus: for the longest length left, subset-sum dynamic programming
on a bitset finds the fullest feasible combination, which is taken out as often as the
counts allow. The pieces then find their place by their rank within their length.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from haat.llm.text import map_rows, read_table, written

SEQUENCE_LENGTH = 4096
END_ID = 1
# What a remembered word takes beside its letters and ids.
ENTRY_BYTES = 200


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The multiset of available lengths with the largest sum up to ``room``.

    Longer lengths are tried first, so that of equally full combinations one
    with long members is found and short lengths stay for later gaps. Bit k of
    the set says whether some combination sums to k.
    """
    sums, full, steps = 1, 1 << room, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not sums & full:
            copies = min(copies, left)
            steps.append((sums, length, copies))
            sums |= sums << length * copies & (full << 1) - 1
            left, copies = left - copies, copies * 2
        if sums & full:
            break
    rest, chosen = sums.bit_length() - 1, Counter()
    for before, length, copies in reversed(steps):
        if not before >> rest & 1:
            chosen[length] += copies
            rest -= length * copies
    return chosen


def plan_bins(counts: dict[int, int], size: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths and how many sequences each fills, using up ``counts``."""
    counts, plan = {length: n for length, n in counts.items() if n}, []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        members = fullest(rest, size - longest) + Counter([longest])
        times = min(counts[length] // n for length, n in members.items())
        plan.append((members, times))
        for length, n in members.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
    return plan


LATIN = "".join(map(chr, range(0x250)))


def split_stem(word: str) -> tuple[str, str]:
    """The Latin letters that a word consists of, in lower case, and the punctuation after them.

    The tokenizer lower-cases letters and never merges them with punctuation, so
    the parts' ids make up the word's, and far fewer parts than words differ. A
    word of any other kind has no stem and is all rest.
    """
    stem = word.rstrip(string.punctuation)
    plain = stem.isalpha() and stem.lower().isalpha() and max(stem + stem.lower()) <= LATIN[-1]
    return (stem.lower(), word[len(stem):]) if plain else ("", word)


class WordIds(dict):
    """Ids of words as little-endian bytes, each encoded when it is first looked up.

    The memo is emptied before it would take more than about ``limit`` bytes, so
    memory stays bounded however many different words a corpus has, short ones too.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 80_000_000):
        super().__init__()
        self.encode, self.limit, self.held = encode, limit, 0

    def __missing__(self, word: str) -> bytes:
        if self.held > self.limit:
            self.clear()
            self.held = 0
        ids = self[word] = self.encode(word)
        self.held += len(word) + len(ids) + ENTRY_BYTES
        return ids


@lru_cache(maxsize=1)
def word_ids(stored: str) -> WordIds:
    """Ids of words, remembered by a worker from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(stored)
    # Stems need neither normalizing nor splitting: their letters go to the merges as the bytes' stand-ins.
    letters = ByteLevel(add_prefix_space=False, use_regex=False)
    stand_ins = {ord(letter): letters.pre_tokenize_str(letter)[0][0] for letter in LATIN if letter.isalpha()}
    merge = tokenizer.model.tokenize
    stems = WordIds(lambda text: array("I", [token.id for token in merge(text.translate(stand_ins))]).tobytes())
    rests = WordIds(lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes())

    def encode(word: str) -> bytes:
        stem, rest = split_stem(word)
        return (stems[stem] if stem else b"") + (rests[rest] if rest else b"")

    return WordIds(encode)


def tokenize(df: DataFrame, tokenizer_file: str, size: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut only where longer than ``size``.

    Words are encoded once and remembered: the tokenizer drops white space and
    merges nothing across it, so a text's ids are those of its words in turn.
    ``task`` and ``nth`` number the pieces of one length within a task. A null
    text counts as empty and gives the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = file.read()

    def start():
        memo, end = word_ids(stored), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()

        def work(rows):
            texts = [(row["text"] or "").replace("\n", " ").split(" ") for row in rows]
            for row, words in zip(rows, texts):
                ids = b"".join(map(memo.__getitem__, words)) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    length = len(part) // 4
                    yield row["doc_id"], piece, at // 4, length, zlib.crc32(part), task, seen[length]
                    seen[length] += 1

        return work

    kind = df.schema["doc_id"].dataType.simpleString()
    return map_rows(df.select("doc_id", "text"), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                                 "task int, nth long", start)


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with columns length, task and nth.

    Every piece has a length from 1 to ``size``; places in a sequence follow each
    other without gaps. The driver sees one count per length and the plan made
    from it, never pieces.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # Where the members of each combination lie among all pieces of their length.
    slots, used, sequence = defaultdict(list), Counter(), 0
    for members, times in plan_bins(counts, size):
        offset = 0
        for length, n in members.items():
            slots[length].append((used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    slots = {length: np.array(rows, np.int64).T for length, rows in slots.items()}

    def start():
        def work(rows):
            for row in rows:
                length, rank = row["length"], row["before"] + row["nth"]
                first, n, sequences, offsets = slots[length]
                at = np.searchsorted(first, rank, "right") - 1
                turn, place = divmod(rank - int(first[at]), int(n[at]))
                yield (*(row[c] for c in kept), int(sequences[at]) + turn, int(offsets[at]) + place * length)

        return work

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return map_rows(pieces.join(before, ["length", "task"]), f"{schema}, sequence_id long, offset long", start)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4,096 tokens: one row per piece with its place.

    Null and empty texts take one token, repeated rows are packed once each, and
    an empty table gives an empty result. Columns beside doc_id and text are ignored.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(written(tokenize(docs, tokenizer_file), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into as few sequences as the method finds."""
    return pack_documents(read_table(spark, folder, "documents"))
