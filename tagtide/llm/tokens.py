"""Token encoding and decoding for text columns. The vocabulary is read once and broadcast."""

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.byte_bpe import ByteBpe
from tagtide.llm.tasks import (
    make_batch_udf,
    flatten_lists,
    broadcast_dataclass,
    whole_text,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_parse_tokenizer = lru_cache(maxsize=2)(ByteBpe.from_json)


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], ByteBpe]:
    """Broadcast a byte-level BPE model in ``tokenizers`` format and return a getter for tasks."""
    return broadcast_dataclass(
        spark, _parse_tokenizer(read_vocabulary(path, DEFAULT_TOKENIZER))
    )


def encode_texts(
    documents: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add token ``ids``, matching ``tokenizers`` with no special tokens, truncation or padding.

    Each row is encoded independently and in full, without a shuffle. Null or empty text has no
    ids. Other columns are preserved; an existing ``ids`` column is replaced.
    """
    get_tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    encode_udf = make_batch_udf(lambda: get_tokenizer().encode, "array<int>")
    return documents.withColumn("ids", encode_udf(whole_text(text_column)))


def decode_ids(
    encoded: DataFrame, tokenizer_path: str | None = None, ids_column: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the text for each array of token ids, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. Other columns are preserved; an existing ``decoded`` column is replaced.
    """
    get_tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    decode_udf = make_batch_udf(lambda: get_tokenizer().decode, "string", is_cheap=True)
    return encoded.withColumn("decoded", decode_udf(F.col(ids_column)))


def ids_sha256(ids: Column) -> Column:
    """Return the hex SHA-256 of token ids in their training format: 32-bit little-endian."""

    def compute_digests(id_lists: pa.ListArray) -> list[str]:
        values, offsets = flatten_lists(id_lists)
        packed = values.astype("<u4")
        return [
            hashlib.sha256(packed[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ]

    return make_batch_udf(lambda: compute_digests, "string", is_cheap=True)(ids)
