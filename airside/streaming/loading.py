"""Streaming ingestion of CSV extract lines."""

from pyspark.sql import DataFrame

from airside.sources.extract_lines import LoadedExtracts, classify_lines
from airside.streaming.running import run_stream


def load_arriving_extracts(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> LoadedExtracts:
    """Append accepted flights and quarantined lines to the ``extracts`` table.

    Both are partitions of a single file sink, whose metadata log commits each batch to both atomically.
    """
    path = f"{output_dir}/extracts"
    writer = (
        classify_lines(lines)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path)
    )
    run_stream(writer, output_dir, interval)
    return LoadedExtracts.read(lines.sparkSession, path)
