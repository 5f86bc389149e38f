"""Convert raw documents to token ids: filter by quality, drop near duplicates, mix sources and tokenise.

Each stage takes a session, the previous stage's output and the data directory. The first three stages preserve
columns outside the ``documents`` schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from airside.llm.jaccard_join import drop_near_duplicates
from airside.llm.mixing import build_balanced_target, select_mixed_documents
from airside.llm.pieces import PieceModel
from airside.llm.queries import quality_model, read_corpus_table, with_token_digests
from airside.sources.tables import save_table
from airside.sources.workspace import resolve_output_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the labels in ``sf_dir``.

    Null and blank texts are scored by the bias term alone.
    """
    return quality_model(spark, sf_dir).accepted(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, keeping 80% of the text by capping the largest sources at the same size.

    A null source is treated as a separate source, and a null ``n_chars`` counts as 0.
    """
    return select_mixed_documents(docs, build_balanced_target(docs, keep=0.8))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with its token ``ids`` and verification digests. Null text yields no tokens."""
    encoded_df = with_token_digests(docs, PieceModel.load())
    return encoded_df.select(
        "doc_id", "source", "ids", "n_tokens", "ids_sha256", "decoded_sha256"
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output`` under the stage name."""
    output_dir = resolve_output_dir(spark, "corpus_pipeline", output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
