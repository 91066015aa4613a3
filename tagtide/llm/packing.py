"""Pack documents into fixed-capacity training sequences with as few splits as possible.

Documents are tokenised in their input partitions. Only piece lengths are shuffled, into fixed-size
pools that are packed independently. A random pool has the same length distribution as the whole
corpus, so the overhead is about one sequence per pool.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.bin_packing import pack
from tagtide.llm.tasks import flatten_lists, to_list_array, iter_slices, whole_text
from tagtide.llm.tokens import broadcast_tokenizer
from tagtide.operators.parallelism import get_shuffle_partitions
from tagtide.sources.workspace import materialize_and_measure

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"
PLACEMENT_SCHEMA = "sequence_id long, offset long"


@dataclass(frozen=True)
class PackingSettings:
    """Packing options, including tokens per sequence, end-of-document token id and pool size."""

    capacity: int = 1024
    end_id: int = 2
    tokenizer_path: str | None = None
    pool_pieces: int = 20_000
    id_column: str = "doc_id"
    text_column: str = "text"


DEFAULTS = PackingSettings()


def _split_documents(
    doc_ids: pa.Array, token_lists: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    """Split documents into pieces. The remainder comes first, so all later pieces are full."""
    token_ids, doc_offsets = flatten_lists(token_lists)
    token_ids, doc_lengths = (
        np.insert(token_ids, doc_offsets[1:], end_id).astype("<i4"),
        np.diff(doc_offsets) + 1,
    )
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = doc_lengths[doc_index] - capacity * (
        piece_counts[doc_index] - 1 - piece_index
    )
    length = np.minimum(end, capacity)
    piece_offsets = np.append(0, np.cumsum(length))
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids_crc32": [
                zlib.crc32(token_ids[a:b])
                for a, b in zip(piece_offsets, piece_offsets[1:])
            ],
            "ids": to_list_array(token_ids, piece_offsets),
        }
    )


def _materialize_pieces(
    documents: DataFrame, settings: PackingSettings, keep_ids: bool
) -> tuple[DataFrame, int]:
    """Return the pieces and their count. Materializing keeps ``number`` stable across retries."""
    tokenizer = broadcast_tokenizer(documents.sparkSession, settings.tokenizer_path)
    text = whole_text(settings.text_column)
    texts = documents.select(settings.id_column, text).toDF("id", "text")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_lists = tokenizer().encode(batch["text"][row_slice])
                pieces = _split_documents(
                    batch["id"][row_slice],
                    token_lists,
                    settings.capacity,
                    settings.end_id,
                )
                yield pieces if keep_ids else pieces.drop_columns("ids")

    schema = f"id {texts.dtypes[0][1]}, {PIECE_SCHEMA}" + (
        ", ids array<int>" if keep_ids else ""
    )
    pieces = texts.mapInArrow(tokenize_and_split, schema)
    return materialize_and_measure(
        pieces.withColumn("number", F.monotonically_increasing_id())
    )


def _assign_to_sequences(
    pieces: DataFrame, num_pieces: int, settings: PackingSettings
) -> DataFrame:
    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("id", "piece", "ids_crc32")]
        )
        bins, offsets = pack(pool["length"].to_numpy(), settings.capacity)
        return (
            pool.append_column("sequence_id", [pool["pool"][0].as_py() << 32 | bins])
            .append_column("offset", [offsets])
            .drop_columns("pool")
        )

    num_pools = max(math.ceil(num_pieces / settings.pool_pieces), 1)
    return (
        pieces.withColumn("pool", F.pmod(F.xxhash64("number"), num_pools))
        # Pools are small but slow to pack, so prevent AQE from coalescing them into a few tasks.
        .repartition(get_shuffle_partitions(pieces), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{pieces.schema.toDDL()}, {PLACEMENT_SCHEMA}")
    )


def pack_documents(
    documents: DataFrame, settings: PackingSettings = DEFAULTS
) -> DataFrame:
    """Compute the packing plan for a table's texts, without storing or shuffling tokens.

    Returns one row per piece: the document id, ``piece``, its ``start`` in the document,
    ``length``, ``ids_crc32``, and its assigned ``sequence_id`` and ``offset``. Only documents
    longer than a sequence are split, into a shorter first piece followed by full sequences.

    Null or empty text produces only the end-of-document token. Every row is packed, including
    duplicates and rows with a null id. Ties in length are broken by ascending id. Other columns
    are ignored, and an empty table produces no sequences.
    """
    pieces, num_pieces = _materialize_pieces(documents, settings, keep_ids=False)
    assignments = _assign_to_sequences(pieces, num_pieces, settings)
    return assignments.drop("number").withColumnRenamed("id", settings.id_column)


def build_packed_sequences(
    documents: DataFrame, settings: PackingSettings = DEFAULTS
) -> DataFrame:
    """Pack as in ``pack_documents`` and build sequences: ``sequence_id``, ``ids``, ``pieces``."""
    pieces, num_pieces = _materialize_pieces(documents, settings, keep_ids=True)
    contents = F.sort_array(F.collect_list(F.struct("offset", "id", "piece", "ids")))
    return (
        _assign_to_sequences(pieces.drop("ids"), num_pieces, settings)
        .join(pieces.select("number", "ids"), "number")
        .groupBy("sequence_id")
        .agg(contents.alias("contents"))
        .select(
            "sequence_id",
            F.flatten("contents.ids").alias("ids"),
            F.transform("contents", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )
