"""Queries that run each operator on a full table from a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    try_element_at,
)

from airside.llm.embedding_dedup import group_by_cosine_similarity
from airside.llm.jaccard_join import group_by_jaccard_similarity
from airside.llm.lm_scoring import score_documents
from airside.llm.mixing import build_balanced_target, mix_sources
from airside.llm.pieces import PieceModel, encode_documents
from airside.llm.quality import QualityModel
from airside.llm.sharding import assign_shards, write_shards
from airside.llm.url_filter import ALLOW, BLOCK, classify_urls
from airside.llm.warc import read_records, write_archive
from airside.session import ensure_min_parallelism
from airside.sources.tables import table_path
from airside.sources.workspace import resolve_output_dir

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Nulls match every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked using the site rules, falling back to the words in the URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).drop("url")


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Group all embeddings by cosine similarity and flag the record to keep in each group."""
    return group_by_cosine_similarity(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 64, output: str | None = None
) -> DataFrame:
    """Shard the documents by consistent hashing, write them and return the stored table."""
    sharded_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), range(n_shards)
    )
    return write_shards(
        sharded_df, f"{resolve_output_dir(spark, 'document_shards', output)}/shards"
    )


def with_token_digests(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode documents, then add ``n_tokens`` and SHA-256 digests of the ``ids`` and the decoded text."""
    return encode_documents(documents, model, round_trip=True).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning both digests and the number of source bytes the pieces cover."""
    documents = ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )
    covered_bytes = coalesce(
        try_element_at("ends", lit(-1)) - get("starts", 0), lit(0)
    ).alias("covered_bytes")
    digests_df = with_token_digests(documents, PieceModel.load(model_file))
    return digests_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", covered_bytes
    )


def shingle_duplicates(
    spark: SparkSession, data_dir: str, *, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group all documents by the Jaccard similarity of their word shingles."""
    return group_by_jaccard_similarity(
        read_corpus_table(spark, data_dir, "documents"), width, threshold
    )


def source_schedule(
    spark: SparkSession, data_dir: str, *, keep: float = 0.8
) -> DataFrame:
    """Build a mixing schedule for all documents, weighting sources as evenly as their sizes allow."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "n_chars"
    )
    return mix_sources(documents, build_balanced_target(documents, keep))


def quality_model(
    spark: SparkSession, data_dir: str, max_training_rows: int = 50_000
) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out a third of them."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityModel.fit(
        documents, labels.where(~_in_fold(3, 1)), max_training_rows=max_training_rows
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, max_training_rows: int = 50_000
) -> DataFrame:
    """Score every document for quality and flag those in the held-out fold."""
    model = quality_model(spark, data_dir, max_training_rows)
    scored_df = model.classify(read_corpus_table(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Train a language model on six sevenths of the documents, and score all of them."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_documents(documents, _in_fold(7, 2), PieceModel.load(model_file))


def archive_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the bundles back and return the record metadata."""
    output_dir = resolve_output_dir(spark, "archive", output)
    return read_records(
        write_archive(read_corpus_table(spark, data_dir, "pages"), output_dir),
        output_dir,
    ).drop("payload")
