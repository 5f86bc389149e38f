"""NumPy implementation of a single-layer causal self-attention network over subword ids, with backpropagation.

Each text is split into overlapping sliding windows. Only the last ``stride`` tokens of a window are targets and
the preceding tokens are context, so every token is predicted exactly once and always has left context.

The output is factorised as in class-based language models: the network predicts the class of the next subword,
and the subword's probability within its class comes from corpus counts. This gives a normalised distribution over
the whole vocabulary at a small fraction of the cost of a full softmax, making it feasible to train on and score
every token of a corpus on CPUs.

Batch activations have one row per feature and one column per target. The long rows let NumPy vectorise its loops,
and BLAS does not need to repack the operands of the small per-window matrix multiplications.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

import numpy as np

from airside.llm.ragged import lengths_to_bounds, concat_ranges, row_sums

# Windows per batch. Small enough for the batch's arrays to fit in the CPU cache.
BATCH_SIZE = 256
# Number of preceding-subword groups used as clustering features. Must be a power of two.
N_GROUPS = 64
_CLUSTERING_PASSES = 10
_SMOOTHING_COUNT = 0.1
# Scores and logits are clipped to this magnitude to keep the float32 softmax finite.
_LOGIT_LIMIT = 40.0
_EMPTY_CLASS_SHARE = 1e-13
_CACHE_LINE = 64


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. The context length ranges from ``window - stride + 1`` to ``window`` tokens.

    The defaults cost about a microsecond per token. Larger networks predict better, especially with more classes.
    """

    window: int = 16
    stride: int = 12
    width: int = 8
    hidden: int = 16
    classes: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or self.width % 2:
            raise ValueError("stride must be from 1 to window, and width must be even")

    def dense_layout(self) -> dict[str, tuple[int, ...]]:
        """Return the shapes of all non-embedding parameters.

        With a single head, the query and key projections are fused into ``match``. The value projection is fused
        into the lower half of ``mix``, whose upper half projects the current token. ``position`` is a learned
        bias for each pair of positions in a window. The last column of ``output`` is the class prior (bias).
        """
        return {
            "match": (self.width, self.width),
            "position": (self.window, self.stride),
            "mix": (2 * self.width, self.hidden),
            "output": (self.classes, self.hidden + 1),
        }


@dataclass(frozen=True)
class Lexicon:
    """Subword classes and within-class natural log probabilities. ``boundary`` is the BOS/EOS token id."""

    counts: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    boundary: int

    @classmethod
    def of(cls, transitions: np.ndarray, boundary: int, n_classes: int) -> "Lexicon":
        """Cluster subwords with similar preceding contexts, using the output of :func:`count_transitions`.

        Runs k-means under KL divergence, initialising each centroid from the subword that the existing ones fit worst.
        The more informative a class is about its context, the better the network can predict the text.
        """
        counts = transitions.sum(axis=1)

        def log_likelihoods(centers: np.ndarray) -> np.ndarray:
            centers = centers + 1e-4 * centers.sum(axis=1, keepdims=True) + 1e-9
            return transitions @ np.log(centers / centers.sum(axis=1, keepdims=True)).T

        max_loglik = (
            transitions
            * np.log(np.maximum(transitions, 1) / np.maximum(counts, 1)[:, None])
        ).sum(axis=1)
        centers = transitions.sum(axis=0, keepdims=True)
        while len(centers) < n_classes:
            centers = np.vstack(
                [
                    centers,
                    transitions[
                        np.argmax(max_loglik - log_likelihoods(centers).max(axis=1))
                    ],
                ]
            )
        for _ in range(_CLUSTERING_PASSES):
            classes = log_likelihoods(centers).argmax(axis=1)
            centers = np.eye(n_classes)[classes].T @ transitions
        counts += _SMOOTHING_COUNT
        within_class_log_probs = np.log(counts / np.bincount(classes, counts)[classes])
        return cls(counts, classes, within_class_log_probs.astype(np.float32), boundary)


def count_transitions(
    texts: Iterable[tuple[np.ndarray, np.ndarray]], vocab_size: int, boundary: int
) -> np.ndarray:
    """Count how often each subword or EOS token follows each group, where a group is the token id mod ``N_GROUPS``."""
    counts = np.zeros(vocab_size * N_GROUPS, np.int64)
    for ids, bounds in texts:
        tokens = np.insert(ids.astype(np.int64), bounds, boundary)
        np.add.at(counts, tokens[1:] * N_GROUPS + (tokens[:-1] & N_GROUPS - 1), 1)
    return counts.reshape(vocab_size, N_GROUPS)


@dataclass(frozen=True)
class Windows:
    """Rows of ``window + 1`` tokens, of which the last ``stride`` are targets. ``real`` is false for padding."""

    tokens: np.ndarray
    real: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, bounds: np.ndarray, config: NetworkConfig, boundary: int
    ) -> "Windows":
        """Split boundary-terminated texts into sliding windows and pad the last batch with empty windows."""
        n_ids = np.diff(bounds)
        context_len = config.window - config.stride + 1
        n_windows = n_ids // config.stride + 1
        offsets = lengths_to_bounds(context_len + n_windows * config.stride)
        padded_ids = np.full(offsets[-1] + config.window + 1, boundary, ids.dtype)
        run_lengths = np.column_stack(
            [np.full_like(n_ids, context_len), n_ids, n_windows * config.stride - n_ids]
        )
        padded_ids[: offsets[-1]][
            np.repeat(np.tile([False, True, False], len(n_ids)), run_lengths.ravel())
        ] = ids
        starts = concat_ranges(offsets[:-1], n_windows, config.stride)
        n_remaining = np.repeat(offsets[:-1] + n_ids + 1, n_windows) - starts
        starts, n_remaining = (
            np.pad(values, (0, -len(values) % BATCH_SIZE))
            for values in (starts, n_remaining)
        )
        tokens = np.lib.stride_tricks.sliding_window_view(
            padded_ids, config.window + 1
        )[starts]
        return cls(
            tokens,
            np.arange(config.stride) < n_remaining[:, None],
            lengths_to_bounds(n_windows),
        )

    def batches(
        self, order: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over ``(tokens, target_mask)`` batches of ``BATCH_SIZE`` windows."""
        ordered = (
            rows if order is None else rows.take(order, axis=0)
            for rows in (self.tokens, self.real)
        )
        return zip(*(rows.reshape(-1, BATCH_SIZE, rows.shape[1]) for rows in ordered))


@contextmanager
def _avoid_buffer_copies() -> Iterator[None]:
    """Temporarily shrink the ufunc buffer, since NumPy copies feature rows that are shorter than the buffer."""
    with np.errstate():
        np.setbufsize(1024)
        yield


def _exponentiate(values: np.ndarray) -> np.ndarray:
    if values.min() < -_LOGIT_LIMIT or values.max() > _LOGIT_LIMIT:
        values.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=values)
    return np.exp(values, out=values)


class _ActivationBuffers:
    """Preallocated activation buffers, overwritten by every batch of the same size."""

    def __init__(self, config: NetworkConfig, n_windows: int, dtype: np.dtype) -> None:
        n_targets = n_windows * config.stride

        def aligned_zeros(*shape: int) -> np.ndarray:
            buffer = np.zeros(math.prod(shape) * dtype.itemsize + _CACHE_LINE, np.uint8)
            return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE)

        def allocate_features(n_rows: int) -> np.ndarray:
            # Pad each row by a cache line to avoid conflict misses from rows mapping to the same cache sets.
            return aligned_zeros(n_rows, n_targets + _CACHE_LINE // dtype.itemsize)[
                :, :n_targets
            ]

        def view_by_window(rows: np.ndarray) -> np.ndarray:
            return rows.reshape(len(rows), n_windows, config.stride).transpose(1, 0, 2)

        self.seen, self.d_seen = (
            aligned_zeros(n_windows, config.window, config.width) for _ in range(2)
        )
        self.latest_by_target, self.by_target = (
            aligned_zeros(n_targets, config.width) for _ in range(2)
        )
        self.queries, self.attention, self.scores = map(
            allocate_features, (config.width, config.window, config.window)
        )
        self.state = allocate_features(2 * config.width)
        self.latest, self.context = np.split(self.state, 2)
        self.hidden_and_one = allocate_features(config.hidden + 1)
        self.hidden, self.hidden_and_one[-1] = self.hidden_and_one[:-1], 1
        self.odds = aligned_zeros(config.classes, n_targets)
        self.totals = aligned_zeros(n_targets)
        # Views of the same buffers as one small matrix per window.
        self.window_queries, self.window_context = view_by_window(
            self.queries
        ), view_by_window(self.context)
        self.window_attention, self.window_scores = view_by_window(
            self.attention
        ), view_by_window(self.scores)

        self.columns = np.arange(n_targets)
        self.floor = aligned_zeros(n_targets)
        self.identity = np.eye(config.width, dtype=dtype)
        self._ones = np.ones(
            max(n_windows, config.window, config.width, config.classes), dtype
        )
        self._visible = np.tri(
            config.stride, config.window, config.window - config.stride, dtype=dtype
        ).T.copy()
        self._places = np.tile(np.arange(config.stride), math.gcd(n_windows, 16))[None]

    def sum_of(self, rows: np.ndarray) -> np.ndarray:
        """Sum the rows of a matrix. Multiplying by a vector of ones is the fastest way to do this."""
        return self._ones[: rows.shape[-2]] @ rows

    def attend(self, bias: np.ndarray) -> None:
        """Convert scores to unnormalised attention weights, applying position bias and causal mask as one factor."""
        factor = (
            np.exp(bias.clip(-_LOGIT_LIMIT / 2, _LOGIT_LIMIT / 2)) * self._visible
        ).take(self._places, axis=1)
        tiled_shape = len(factor), -1, self._places.size
        np.multiply(
            _exponentiate(self.scores).reshape(tiled_shape),
            factor,
            out=self.attention.reshape(tiled_shape),
        )
        self.totals = self.sum_of(self.attention)


class Network:
    """Attention network backed by a flat ``parameters`` array: dense parameters followed by embeddings."""

    def __init__(
        self, config: NetworkConfig, lexicon: Lexicon, parameters: np.ndarray
    ) -> None:
        self.shape = config
        self.lexicon = lexicon
        self.parameters = parameters
        layout = config.dense_layout()
        *views, embeddings = np.split(
            parameters,
            lengths_to_bounds([math.prod(dims) for dims in layout.values()])[1:],
        )
        self.dense = {
            name: view.reshape(dims)
            for (name, dims), view in zip(layout.items(), views)
        }
        self.embeddings = embeddings.reshape(-1, config.width)
        self._activations = cache(
            partial(_ActivationBuffers, config, dtype=parameters.dtype)
        )

    @classmethod
    def untrained(cls, config: NetworkConfig, lexicon: Lexicon, seed: int) -> "Network":
        """Initialise a network that predicts the unigram distribution."""
        n_params = (
            sum(map(math.prod, config.dense_layout().values()))
            + len(lexicon.counts) * config.width
        )
        initial_params = np.random.default_rng(seed).normal(
            0, config.width**-0.5, n_params
        )
        network = cls(config, lexicon, initial_params.astype(np.float32))
        distances = (
            np.arange(config.window - config.stride, config.window)
            - np.arange(config.window)[:, None]
        )
        network.dense["position"][:] = -np.log1p(np.abs(distances - 1))
        network.dense["output"][:] = 0
        class_counts = np.bincount(lexicon.classes, lexicon.counts, config.classes)
        network.dense["output"][:, -1] = np.log(
            np.maximum(class_counts / class_counts.sum(), _EMPTY_CLASS_SHARE)
        )
        return network

    def _forward(self, tokens: np.ndarray) -> _ActivationBuffers:
        """Run the forward pass and return the activations, with unnormalised class probabilities in ``odds``."""
        dense = self.dense
        batch = self._activations(len(tokens))
        stride = self.shape.stride
        self.embeddings.take(tokens[:, :-1], axis=0, out=batch.seen, mode="clip")
        batch.latest_by_target.reshape(len(tokens), stride, -1)[:] = batch.seen[
            :, -stride:
        ]
        batch.latest[:] = batch.latest_by_target.T

        np.matmul(dense["match"].T, batch.latest, out=batch.queries)
        np.matmul(batch.seen, batch.window_queries, out=batch.window_scores)
        batch.attend(dense["position"])
        np.matmul(batch.seen.mT, batch.window_attention, out=batch.window_context)
        batch.context /= batch.totals

        np.matmul(dense["mix"].T, batch.state, out=batch.hidden)
        np.maximum(batch.hidden, batch.floor, out=batch.hidden)
        _exponentiate(np.matmul(dense["output"], batch.hidden_and_one, out=batch.odds))
        return batch

    def _class_cells(
        self, targets: np.ndarray, batch: _ActivationBuffers
    ) -> np.ndarray:
        """Return the flat index into ``batch.odds`` of each target's class."""
        return self.lexicon.classes.take(targets).ravel() * targets.size + batch.columns

    def target_log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target token in the given windows."""
        batch = self._forward(tokens)
        targets = tokens[:, -self.shape.stride :].astype(np.intp)
        class_probs = batch.odds.take(self._class_cells(targets, batch)) / batch.sum_of(
            batch.odds
        )
        return np.log(class_probs).reshape(
            targets.shape
        ) + self.lexicon.log_shares.take(targets)

    def log10_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token."""
        windows = Windows.of(ids, bounds, self.shape, self.lexicon.boundary)
        with _avoid_buffer_copies():
            log_probs = [
                self.target_log_probabilities(tokens) * mask
                for tokens, mask in windows.batches()
            ]
        target_bounds = windows.bounds * self.shape.stride
        return row_sums(
            np.concatenate(log_probs, axis=None)[: target_bounds[-1]], target_bounds
        ) / math.log(10)

    def gradients(
        self, tokens: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients of the summed negative log-likelihood for the dense parameters and each input embedding.

        Gradients reuse activation buffers that are no longer needed. The next batch overwrites the embedding gradients.
        """
        dense = self.dense
        batch = self._forward(tokens)
        width = self.shape.width
        stride = self.shape.stride
        d_logits = batch.odds
        mask = mask.ravel().astype(batch.odds.dtype)
        d_logits *= mask / batch.sum_of(d_logits)
        np.subtract.at(
            d_logits.ravel(), self._class_cells(tokens[:, -stride:], batch), mask
        )
        d_dense = {"output": d_logits @ batch.hidden_and_one.T}
        relu_mask = batch.hidden > 0
        d_hidden = np.matmul(dense["output"][:, :-1].T, d_logits, out=batch.hidden)
        d_hidden *= relu_mask
        d_dense["mix"] = batch.state @ d_hidden.T

        d_context = np.matmul(dense["mix"][width:], d_hidden, out=batch.queries)
        d_context /= batch.totals
        np.matmul(batch.seen, batch.window_queries, out=batch.window_scores)
        d_scores = batch.scores
        d_scores -= batch.sum_of(
            np.multiply(d_context, batch.context, out=batch.context)
        )
        d_scores *= batch.attention
        d_dense["position"] = batch.sum_of(batch.window_scores.swapaxes(0, 1))
        np.matmul(batch.seen.mT, batch.window_scores, out=batch.window_context)
        d_queries = batch.context
        d_dense["match"] = batch.latest @ d_queries.T

        # Accumulate embedding gradients from each use: as a value, as a key and as the current token.
        by_window = batch.by_target.reshape(len(tokens), stride, width)
        d_inputs = batch.d_seen
        np.matmul(d_context.T, batch.identity, out=batch.by_target)
        np.matmul(batch.window_attention, by_window, out=d_inputs)
        np.matmul(batch.latest_by_target, dense["match"], out=batch.by_target)
        d_inputs += np.matmul(batch.window_scores, by_window, out=batch.seen)
        np.matmul(d_hidden.T, dense["mix"][:width].T.copy(), out=batch.by_target)
        batch.by_target += np.matmul(
            d_queries.T, dense["match"].T.copy(), out=batch.latest_by_target
        )
        d_inputs.reshape(len(tokens), -1)[:, -stride * width :] += by_window.reshape(
            len(tokens), -1
        )
        return np.concatenate([d_dense[name] for name in dense], axis=None), d_inputs

    def train(
        self, texts: Iterable[tuple[np.ndarray, np.ndarray]], lr_scale: float, seed: int
    ) -> int:
        """Train in place for one epoch over ``(ids, bounds)`` chunks and return the number of tokens processed.

        Dense parameters use Adam. Embeddings use SGD with a lower learning rate for frequent subwords, whose
        gradients accumulate within a batch. ``lr_scale`` scales both learning rates.
        """
        dense = self.parameters[: -self.embeddings.size]
        exp_avg = np.zeros_like(dense)
        exp_avg_sq = np.zeros_like(dense)
        step = 0
        n_tokens = 0
        expected_counts = (
            self.lexicon.counts
            / self.lexicon.counts.sum()
            * BATCH_SIZE
            * self.shape.stride
        )
        step_sizes = (-0.1 * lr_scale / (1 + expected_counts / 4)).astype(np.float32)
        step_sizes = np.repeat(step_sizes[:, None], self.shape.width, axis=1)
        # Scatter-add cost is per element, so pack each pair of floats into one complex number.
        packed = self.embeddings.view(np.complex64)
        indices = np.arange(packed.size).reshape(packed.shape)
        rng = np.random.default_rng(seed)
        for ids, bounds in texts:
            windows = Windows.of(ids, bounds, self.shape, self.lexicon.boundary)
            n_tokens += len(ids) + len(bounds) - 1
            with _avoid_buffer_copies():
                for tokens, mask in windows.batches(
                    rng.permutation(len(windows.tokens))
                ):
                    d_dense, d_inputs = self.gradients(tokens, mask)
                    step += 1
                    exp_avg += 0.1 * (d_dense - exp_avg)
                    exp_avg_sq += 0.01 * (d_dense**2 - exp_avg_sq)
                    dense -= (
                        0.01
                        * lr_scale
                        * exp_avg
                        / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
                    )
                    inputs = tokens[:, :-1].astype(np.intp)
                    d_inputs *= step_sizes.take(inputs, axis=0)
                    np.add.at(
                        packed.ravel(),
                        indices.take(inputs, axis=0).ravel(),
                        d_inputs.view(np.complex64).ravel(),
                    )
        return n_tokens
