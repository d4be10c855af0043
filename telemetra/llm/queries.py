"""The operators applied to the stored tables, with production settings.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.embedding_pairs import similar_vectors
from telemetra.llm.exact_dedup import exact_duplicates
from telemetra.llm.jaccard_join import similar_documents
from telemetra.llm.merkle import audit
from telemetra.llm.mixing import mixture
from telemetra.llm.page_text import main_texts
from telemetra.llm.pieces import encode_documents
from telemetra.llm.quality import quality_scores
from telemetra.llm.secret_scan import secret_report
from telemetra.llm.sharding import read_shards, text_size, write_shards
from telemetra.llm.stored import table
from telemetra.llm.token_files import read_tokens, write_tokens
from telemetra.llm.toxicity import toxicity_scores
from telemetra.llm.vector_codes import compress_vectors
from telemetra.session import run_folder


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secret_report(table(spark, data_dir, "documents"))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by near-equal word shingles."""
    return similar_documents(table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which row of each stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    return mixture(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, written to packed files and read back from them.

    The tokenizer lies in `tokenizer_dir`, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(spark, "token-files")
    write_tokens(table(spark, data_dir, "documents"), folder, tokenizer)
    return read_tokens(spark, folder)


def vector_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label that nearly coincide."""
    return similar_vectors(table(spark, data_dir, "embeddings"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them.

    The model lies in `tokenizer_dir`, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(table(spark, data_dir, "documents"), model)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 16 of nearly equal size, and its slot there, read back from the shards written."""
    folder = run_folder(spark, "shards")
    write_shards(table(spark, data_dir, "documents"), folder, 16)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, folder, "doc_id long, text string, slot long, shard int").select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document checked against the corpus's hash tree, a fifth of them after their letters were lower-cased."""
    upper = "".join(map(chr, range(65, 91)))
    return audit(table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                 text=F.translate("text", upper, upper.lower())).drop("version")


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight codebook indices, with its error."""
    return compress_vectors(table(spark, data_dir, "embeddings"))
