"""Score documents with a self-attention language model and a unigram baseline, both trained on the input corpus.

The network trains for one epoch, split into a few rounds (*sweeps*). In each sweep, every task trains a replica on
its partition, and the parameter updates are averaged. The baseline counts every word of the training text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, when

from airside.functions.randomness import DEFAULT_SEED, random_below
from airside.llm.attention import (
    N_GROUPS,
    Lexicon,
    Network,
    NetworkConfig,
    count_transitions,
)
from airside.llm.averaging import CHUNK_SCHEMA, to_chunks, weighted_mean, weighted_sum
from airside.llm.corpus_counts import HashedItems, map_with_counts
from airside.llm.pieces import PieceModel
from airside.llm.ragged import (
    lengths_to_bounds,
    from_bytes,
    iter_slices,
    row_sums,
    to_bytes,
)
from airside.llm.scratch import Scratch
from airside.llm.subwords import WordEncoder, token_id_dtype
from airside.llm.words import Words
from airside.sources.workspace import materialize

# A replica learns little from fewer tokens than this, so small partitions are coalesced for training.
_MIN_TASK_TOKENS = 1 << 21
# Each task that counts transitions returns a full count matrix, so give it this many tokens per cell.
_TOKENS_PER_CELL = 16
_PREPARED_SCHEMA = (
    "doc_id long, held_out boolean, sweep int, n_tokens long, n_known long, log_counts double, vocabulary double, "
    "n_subwords long, subwords binary"
)


def _unpack_subwords(
    tokenizer: PieceModel, arrays: Iterable[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        from_bytes(packed, token_id_dtype(tokenizer)) for packed in iter_slices(arrays)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its tokenizer. Its size depends on the vocabulary and network config, not the corpus."""

    pieces: PieceModel
    shape: NetworkConfig
    lexicon: Lexicon
    parameters: np.ndarray

    def _network(self) -> Network:
        return Network(self.shape, self.lexicon, self.parameters.copy())

    def after_training(
        self, subwords: DataFrame, pace: float, seed: int
    ) -> "LanguageModel":
        """Return the updated model after one training sweep over a column of packed token ids."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = self._network()
            if n_tokens := network.train(
                _unpack_subwords(self.pieces, (batch[0] for batch in batches)),
                pace,
                seed,
            ):
                yield to_chunks(network.parameters - self.parameters, n_tokens)

        mean_delta = weighted_mean(
            subwords.mapInArrow(train_partition, CHUNK_SCHEMA), len(self.parameters)
        )
        return replace(self, parameters=self.parameters + mean_delta.astype(np.float32))

    def score_subwords(self, subwords: Column) -> Column:
        """Return the log10 probability of each sequence of packed token ids, including the EOS token."""

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = self._network()
            for ids, bounds in _unpack_subwords(self.pieces, batches):
                yield pa.array(network.log10_probabilities(ids, bounds))

        return arrow_udf(score, "double")(subwords)


def fit_language_model(
    train_df: DataFrame,
    tokenizer: PieceModel,
    config: NetworkConfig,
    sweeps: int,
    seed: int,
) -> LanguageModel:
    """Train a model on rows of packed ``subwords`` and their ``n_subwords``, using each row in its assigned ``sweep``."""
    vocab_size = len(tokenizer.widths)
    eos_id = tokenizer.processor().eos_id()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_chunks(
            count_transitions(
                _unpack_subwords(tokenizer, (batch[0] for batch in batches)),
                vocab_size,
                eos_id,
            )
        )

    n_subwords = train_df.agg(F.sum("n_subwords")).first()[0] or 1
    n_train_tasks = math.ceil(n_subwords / sweeps / _MIN_TASK_TOKENS)
    n_count_tasks = math.ceil(n_subwords / (vocab_size * N_GROUPS * _TOKENS_PER_CELL))
    counts = (
        train_df.select("subwords")
        .coalesce(n_count_tasks)
        .mapInArrow(count_partition, CHUNK_SCHEMA)
    )
    lexicon = Lexicon.of(
        weighted_sum(counts, vocab_size * N_GROUPS)[0].reshape(vocab_size, N_GROUPS),
        eos_id,
        config.classes,
    )
    model = LanguageModel(
        tokenizer, config, lexicon, Network.untrained(config, lexicon, seed).parameters
    )
    for sweep in range(sweeps):
        sweep_df = (
            train_df.where(col("sweep") == sweep)
            .select("subwords")
            .coalesce(n_train_tasks)
        )
        model = model.after_training(
            sweep_df, pace=1 - sweep / sweeps, seed=seed + sweep
        )
    return model


def _prepare_documents(texts: DataFrame, tokenizer: PieceModel) -> DataFrame:
    """Compute each document's packed subwords and the word statistics that the baseline needs.

    ``vocabulary`` sums to the number of distinct training words, as each of a word's ``c`` occurrences adds ``1 / c``.
    """
    # Python workers reuse broadcast values across tasks, so storing the encoder in one preserves its word cache.
    worker_cache = texts.sparkSession.sparkContext.broadcast({})

    def hash_words(block: pa.Table) -> HashedItems:
        word_batches = [
            Words.of(pc.ascii_lower(batch))
            for batch in iter_slices(block["text"].chunks)
        ]
        n_words = np.concatenate([np.diff(words.bounds) for words in word_batches])
        hashes = np.concatenate([words.hashes() for words in word_batches])
        return HashedItems(
            hashes,
            lengths_to_bounds(n_words),
            np.repeat(~block["held_out"].to_numpy(), n_words),
        )

    def summarise(block: pa.Table, words: HashedItems, counts: np.ndarray) -> pa.Table:
        encoder = worker_cache.value.setdefault("encoder", WordEncoder(tokenizer))
        ids, bounds = encoder.encode(
            Words.of(pc.ascii_lower(block["text"])), words.distinct
        )
        return pa.table(
            {
                **{name: block[name] for name in ("doc_id", "held_out", "sweep")},
                "n_tokens": np.diff(words.bounds) + 1,
                "n_known": row_sums(counts > 0, words.bounds, np.int64),
                "log_counts": row_sums(np.log(counts + 1), words.bounds) / math.log(10),
                "vocabulary": row_sums(
                    words.counted / np.maximum(counts, 1), words.bounds
                ),
                "n_subwords": np.diff(bounds) + 1,
                "subwords": to_bytes(ids, bounds),
            }
        )

    return map_with_counts(texts, hash_words, summarise, _PREPARED_SCHEMA)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    tokenizer: PieceModel,
    config: NetworkConfig = NetworkConfig(),
    sweeps: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    A text's tokens are its words, with A-Z lower-cased, plus an EOS token. Returns, per row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (the training corpus size), ``base_score``
    (the unigram log10 probability with add-one smoothing), ``score`` (the network's log10 probability),
    ``n_subwords`` and the network's ``perplexity`` per subword.

    ``tokenizer`` must have an EOS id and byte pieces, and must split words at spaces. A null text is treated as empty,
    so it has only the EOS token. A null ``held_out`` is treated as true. Duplicate rows are counted separately.
    Without training text, every subword is equally likely. Other columns are ignored.
    """
    if tokenizer.processor().eos_id() < 0 or not tokenizer.continues.any():
        raise ValueError("The tokenizer needs an end id and byte pieces")
    is_held_out = coalesce(held_out, lit(True))
    sweep = (
        when(is_held_out, -1)
        .otherwise(random_below(lit(sweeps), "sweep", seed, "doc_id"))
        .cast("int")
    )
    texts = documents.select(
        col("doc_id").cast("long"),
        "text",
        is_held_out.alias("held_out"),
        sweep.alias("sweep"),
    )
    with Scratch(documents.sparkSession) as scratch:
        prepared = scratch.store(
            _prepare_documents(texts, tokenizer), partition_by="sweep"
        )
        train_df = prepared.where("sweep >= 0")
        totals = train_df.agg(
            count("*"), F.sum("n_tokens"), F.sum("vocabulary")
        ).first()
        n_eos, n_tokens, n_distinct_words = (round(total or 0) for total in totals)
        vocab_size = n_distinct_words + bool(n_eos)
        log_counts = col("log_counts") + math.log10(n_eos + 1)
        model = fit_language_model(train_df, tokenizer, config, sweeps, seed)
        scores = prepared.select(
            *["doc_id", "held_out", "n_tokens"],
            (col("n_known") + int(n_eos > 0)).alias("n_known"),
            lit(n_tokens).cast("long").alias("train_tokens"),
            (
                log_counts - col("n_tokens") * math.log10(n_tokens + vocab_size + 1)
            ).alias("base_score"),
            model.score_subwords(col("subwords")).alias("score"),
            "n_subwords",
        )
        return materialize(scores).withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_subwords"))
        )
