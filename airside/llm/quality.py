"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al. 2013).

Features are unigram and bigram counts of words and *word shapes*, normalised by the text's word count. Shape
features let the model detect all-caps text, symbol noise and repetition even in words not seen during training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from airside.functions.randomness import DEFAULT_SEED, random_bits
from airside.llm.averaging import CHUNK_SCHEMA, to_chunks, weighted_mean
from airside.llm.ragged import iter_slices, row_sums, run_start_mask
from airside.llm.samples import bounded_sample
from airside.llm.words import Words, extend_hashes, mix64
from airside.sources.workspace import materialize

# Target number of training examples per task.
SHARD_ROWS = 4000
_BIAS = 0


def _build_byte_classes() -> np.ndarray:
    """Build a byte lookup table with one class each for lowercase, uppercase and digits. Non-ASCII is lowercase."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[128:] = ord("a")
    return classes


def hash_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices for the n-grams ending at each word (one row per feature type) and the text bounds."""
    words = Words.of(texts)
    classes = _build_byte_classes()
    hashes = words.hashes()
    text_starts = words.bounds[:-1][np.diff(words.bounds) > 0]
    is_run_start = run_start_mask(hashes)
    is_run_start[text_starts] = True
    shapes = mix64(
        classes[words.data[words.starts]] << 9
        | classes[words.data[words.ends - 1]] << 1
        | is_run_start
    )
    ngrams = []
    for tokens in (hashes, shapes):
        previous = np.roll(tokens, 1)
        previous[text_starts] = 1
        ngrams += [tokens, extend_hashes(previous, tokens)]
    return (
        np.maximum(np.array(ngrams) >> (64 - bits), _BIAS + 1).view(np.int64),
        words.bounds,
    )


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (FTRL) hyperparameters.

    The optimiser state holds two values per feature: the sum of adjusted gradients and the square root of the
    sum of squared gradients.
    """

    bits: int = 18
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001
    epochs: int = 4

    def weights(self, sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. The L1 penalty makes them sparse."""
        return (np.clip(sums, -self.l1, self.l1) - sums) / (
            (self.beta + norms) / self.alpha + self.l2
        )

    def _sparse_rows(
        self, texts: pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in iter_slices(texts.chunks):
            ngrams, bounds = hash_ngrams(batch, self.bits)
            for start, stop in pairwise(bounds):
                features, counts = np.unique(
                    ngrams[:, start:stop].astype(np.int32), return_counts=True
                )
                yield np.insert(features, 0, _BIAS), np.insert(
                    counts / max(stop - start, 1), 0, 1
                ).astype(np.float32)

    def learn(self, examples: pa.Table) -> np.ndarray:
        """Run ``epochs`` passes of online updates over ``text`` and ``label`` and return the optimiser state."""
        sums, norms = state = np.zeros((2, 1 << self.bits))
        rows = list(
            zip(self._sparse_rows(examples["text"]), examples["label"].to_pylist())
        )
        for (features, values), label in rows * self.epochs:
            old_sums = sums.take(features)
            old_norms = norms.take(features)
            weights = self.weights(old_sums, old_norms)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_norms = np.sqrt(old_norms**2 + gradient**2)
            sums[features] = (
                old_sums + gradient - (new_norms - old_norms) / self.alpha * weights
            )
            norms[features] = new_norms
        return state


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature. The feature count is a power of two."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_training_rows: int = 50_000,
        ftrl: Ftrl = Ftrl(),
        seed: int = DEFAULT_SEED,
    ) -> "QualityModel":
        """Train using only the ``text`` of documents whose ``doc_id`` is labelled 0 or 1.

        A seeded sample of at most ``max_training_rows`` labels is hash-partitioned into shards. Each task runs
        FTRL on one shard, and the states are averaged. Labels are deduplicated, but conflicting labels are both
        kept. If there are no valid labels, all weights are 0.
        """
        valid_df = labels.select("doc_id", col(label).cast("int").alias("label")).where(
            "label IN (0, 1)"
        )
        hashed_df = (
            valid_df.dropna()
            .distinct()
            .withColumn("draw", random_bits("quality", seed, "doc_id", "label"))
        )
        sample_df = materialize(bounded_sample(hashed_df, "draw", max_training_rows))
        n_shards = max(math.ceil(sample_df.count() / SHARD_ROWS), 1)
        training_df = documents.select("doc_id", "text").join(
            broadcast(sample_df), "doc_id"
        )

        def train_shard(shard: pa.Table) -> pa.Table:
            state = ftrl.learn(
                shard.sort_by([("draw", "ascending"), ("text", "ascending")])
            )
            return pa.Table.from_batches([to_chunks(state, weight=len(shard))])

        sharded_df = training_df.distinct().withColumn(
            "shard", pmod(xxhash64("draw", "text"), lit(n_shards))
        )
        state = weighted_mean(
            sharded_df.groupBy("shard").applyInArrow(train_shard, CHUNK_SCHEMA),
            2 << ftrl.bits,
        )
        return cls(ftrl.weights(*state.reshape(2, -1)).astype(np.float32))

    def probability(self, text: Column) -> Column:
        """Return the probability of label 1, computed with a sparse dot product over the full text.

        A text with no words is scored on the bias alone.
        """
        weights = self.weights
        bits = len(self.weights).bit_length() - 1

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_slices(batches):
                ngrams, bounds = hash_ngrams(texts, bits)
                dot_products = row_sums(
                    weights.take(ngrams).sum(axis=0), bounds
                ) / np.maximum(np.diff(bounds), 1)
                yield pa.array(_sigmoid(weights[_BIAS] + dot_products))

        return arrow_udf(score, "double")(text)

    def classify(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``). Null text is treated as empty."""
        scored_df = documents.withColumn("score", self.probability(col("text")))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def accepted(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that :meth:`classify` predicts as 1, leaving their columns unchanged."""
        return documents.where(self.probability(col("text")) >= threshold)
