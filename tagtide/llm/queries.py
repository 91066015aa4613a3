"""Queries that apply each operator to its full input table with production settings.

Tables are read from ``<data_dir>/<name>.parquet``. These functions return compact reports; use
the underlying operators to get the full texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import (
    chat,
    embedding_dedup,
    html_extraction,
    packing,
    secret_scan,
    sharding,
    simhash,
    tokens,
    toxicity,
)
from tagtide.operators.parallelism import repartition_small_scan
from tagtide.sources.inputs import input_path

FOLDS = 5
SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test fold (one fifth of the documents)."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return toxicity.screen_documents(
        documents, training_labels(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "lang",
        "threshold",
        "rejected",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts, a digest of known-pattern spans, and all spans.

    A known-pattern span covers the full match, so for an assignment it includes the variable name.
    """
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    scanned_df = secret_scan.find_secrets(documents, whole_assignments=True)
    known_pattern_spans = F.filter("secrets", lambda span: span.kind != "random")

    def count_secrets(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    return scanned_df.select(
        "doc_id",
        *map(count_secrets, secret_scan.KNOWN_SECRET_PATTERNS),
        F.sha2(secret_scan.format_spans(known_pattern_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective as text, token ids and masks."""
    perspectives = chat.rotate_perspectives(
        read_table(spark, data_dir, "conversations")
    )
    return chat.render_dialogues(perspectives).drop("messages")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate links and group (same label, cosine similarity >= 0.98)."""
    return embedding_dedup.find_embedding_groups(
        read_table(spark, data_dir, "embeddings")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = html_extraction.extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of 1024 tokens."""
    return packing.pack_documents(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and group (Hamming distance <= 3)."""
    return simhash.find_simhash_groups(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 24 shards, and its shard if one more is added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(
        records, SHARDS, identity=["text_crc32", "size"]
    ).select(
        *records.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.rendezvous_shard("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return tokens.decode_ids(tokens.encode_texts(documents)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        tokens.ids_sha256(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
