"""Token counts of whole texts for a SentencePiece BPE model.

Most pre-tokens of a text are vocabulary entries, and an entry that encodes alone
as one token needs no merging. Which entries do is proved once, before any text is
read; a text then costs a regular-expression split, set lookups for the proven
pre-tokens, and real merging only for the others.
"""

from __future__ import annotations

import os
import re

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.llm.text import WordMemo, map_texts, plain_text, read_table

# A run of spaces with what follows it, a stretch without a leading space, or a line feed.
PRE_TOKEN = re.compile(r" +[^ \n]*|[^ \n]+|\n")
SPACE_MARK = "▁"
CONTEXT_LIMIT = 4096


def _lengths(model: sentencepiece.SentencePieceProcessor, parts: list[str]) -> list[int]:
    """Token counts of pre-tokens as they stand inside a text.

    A leading line feed takes the mark that the model puts before every text;
    both it and the line feed are single tokens and are taken off again.
    """
    return [len(ids) - 2 for ids in model.encode(["\n" + part for part in parts], num_threads=1)] if parts else []


def prove_whole_tokens(model: sentencepiece.SentencePieceProcessor) -> frozenset[str]:
    """Pre-tokens that the model always encodes as exactly one token.

    Counting pre-tokens apart is exact only if no vocabulary entry reaches over
    the places where texts are split; a model with such an entry is refused.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|\n", piece) for piece in pieces):
        raise ValueError("the vocabulary has entries that reach over a space or a line feed")
    if _lengths(model, ["  ", "\n"]) != [1, 1] or len(model.encode("\n")) != 2:
        raise ValueError("the model does not keep spaces and line feeds as they are")
    strings = [s for s in {piece.replace(SPACE_MARK, " ") for piece in pieces} | {"\n"} if PRE_TOKEN.fullmatch(s)]
    return frozenset(s for s, n in zip(strings, _lengths(model, strings)) if n == 1)


def count_tokens(df: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens`` of every row's whole text, without begin or end tokens; ``text`` itself is left out.

    A null text counts as empty and has no tokens; repeated rows and null ids
    are kept row for row. A text without spaces is one pre-token, merged whole.
    """
    with open(model_file, "rb") as file:
        stored = file.read()
    whole = prove_whole_tokens(sentencepiece.SentencePieceProcessor(model_proto=stored))

    def start():
        model = sentencepiece.SentencePieceProcessor(model_proto=stored)
        memo = WordMemo(lambda parts: _lengths(model, parts))

        def count(texts):
            split = [PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " ")) if text else [] for text in texts]
            rest = [[part for part in parts if part not in whole] for parts in split]
            memo.learn(set().union(*rest))
            return ((len(parts) - len(others) + sum(map(memo.__getitem__, others)),)
                    for parts, others in zip(split, rest))

        return count

    return map_texts(df, "n_tokens long", start)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """UTF-8 bytes, tokens and whether a text exceeds the context of 4,096 tokens, for every document."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(plain_text()).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, model_file).withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)
