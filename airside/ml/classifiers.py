"""Five families of classifiers with a common interface.

A classifier is an immutable set of hyperparameters. Fitting returns a model whose ``predict`` adds an integer
``prediction`` column. Labels are small non-negative integers; any of them may be absent from the training data.
"""

import threading
import warnings
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    get,
    lit,
    zip_with,
)

from airside.ml.kernel_map import KernelMap
from airside.ml.logistic_fits import ConvergenceWarning, fit_weights
from airside.ml.training import (
    SINGLE_FIT_PARTITIONS,
    repartition_deterministically,
    with_mllib_features,
)
from airside.operators.joins import Lookup
from airside.operators.neighbours import (
    EXACT_SIZES,
    CellSizes,
    NeighbourIndex,
    majority_vote,
)
from airside.operators.sampling import sample_rows
from airside.session import CONCURRENT_JOBS, run_concurrently
from airside.sources.workspace import materialize, release_shuffles

# The maximum tree depth that MLlib supports.
MAX_TREE_DEPTH = 30
# An unpruned tree has up to two nodes per training row, all held in driver memory.
MAX_TREE_ROWS = 1_000_000
N_LANDMARKS = 128

# Limit concurrent tree fits across all hyperparameter searches to bound driver memory.
_tree_fit_semaphore = threading.BoundedSemaphore(CONCURRENT_JOBS)
# SVMs with more kernel values than this are fitted serially, since MLlib caches its own copy of them for each fit.
_VALUES_OF_A_LARGE_MACHINE = 32_000_000
_large_svm_lock = threading.Lock()
# A k-NN query probes only a few cells, so small cells keep it cheap.
KNN_CELL_SIZES = CellSizes(target=2048, fanout=1024)


@dataclass(frozen=True)
class LabelledSet:
    """Training points and the row count of each class."""

    points: DataFrame
    counts: Mapping[int, int]
    _samples: dict[tuple[int, int], "LabelledSet"] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _sampling: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls, points: DataFrame, min_partitions: int = SINGLE_FIT_PARTITIONS
    ) -> "LabelledSet":
        """Build a training set with deterministic partitioning, so that every classifier is reproducible."""
        dataset = cls.in_place(points)
        return cls(
            repartition_deterministically(points, dataset.size, min_partitions),
            dataset.counts,
        )

    @classmethod
    def in_place(cls, points: DataFrame) -> "LabelledSet":
        """Build a training set without repartitioning.

        This saves a copy for logistic regression and k-NN, which do not depend on row order.
        """
        return cls(points, dict(sorted(points.groupBy("label").count().collect())))

    @property
    def classes(self) -> list[int]:
        return list(self.counts)

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    def at_most(self, max_rows: int, seed: int) -> "LabelledSet":
        """Return a random sample of ``max_rows`` points, or the whole set if it is within that limit.

        The sample is materialized once and reused by every tree and forest that requests it.
        """
        if self.size <= max_rows:
            return self
        with self._sampling:
            if (max_rows, seed) not in self._samples:
                sample = sample_rows(
                    self.points, ["id"], max_rows, seed, "training sample"
                )
                self._samples[max_rows, seed] = LabelledSet.in_place(
                    repartition_deterministically(
                        sample, max_rows, SINGLE_FIT_PARTITIONS
                    )
                )
            return self._samples[max_rows, seed]

    def class_place(self) -> Column:
        """Return the zero-based index of each point's label in ``classes``."""
        return array_position(lit(self.classes), col("label")) - 1

    def for_mllib(self) -> DataFrame:
        """Return the MLlib input columns: ``features``, and the class index (:meth:`class_place`) as ``label``."""
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.classes), 2)}
        }
        class_index = (
            self.class_place().cast("double").alias("label", metadata=label_metadata)
        )
        return with_mllib_features(self.points).select("features", class_index)


class Model(Protocol):
    def predict(self, points: DataFrame) -> DataFrame: ...


def label_probability(label: int) -> Column:
    """Return a label's probability from a tree, forest or logistic model, or 0 if it was unseen in training."""
    return coalesce(get("probability", label), lit(0.0))


@dataclass(frozen=True)
class ConstantModel:
    """Predicts a constant label. Used when the training set has fewer than two classes."""

    label: int

    def predict(self, points: DataFrame) -> DataFrame:
        return points.withColumns(
            {
                "prediction": lit(self.label),
                "probability": lit([0.0] * self.label + [1.0]),
                "margin": lit(1.0 if self.label else -1.0),
            }
        )


def _with_prediction(
    scored: DataFrame, classes: Sequence[int], input_cols: Sequence[str]
) -> DataFrame:
    """Reindex ``chances`` (by class index) into ``probability`` (by label), and add its argmax as ``prediction``."""
    label_probs = [
        col("chances")[classes.index(label)] if label in classes else lit(0.0)
        for label in range(max(classes) + 1)
    ]
    argmax = array_position("probability", array_max("probability")) - 1
    return scored.select(
        *input_cols, array(*label_probs).alias("probability")
    ).withColumn("prediction", argmax.cast("int"))


@dataclass(frozen=True)
class ProbabilityModel:
    """Wraps a fitted MLlib model. Predictions include ``probability``, an array indexed by label."""

    fitted: Transformer
    classes: Sequence[int]

    def predict(self, points: DataFrame) -> DataFrame:
        scored = self.fitted.transform(with_mllib_features(points))
        scored = scored.withColumn("chances", vector_to_array("probability"))
        return _with_prediction(scored, self.classes, points.columns)


@dataclass(frozen=True)
class LeafModel:
    """An MLlib tree that assigns each point a ``leaf``, with per-leaf ``probability`` from the full training set."""

    fitted: Transformer
    leaves: Lookup
    classes: Sequence[int]

    @classmethod
    def of(cls, fitted: Transformer, training: LabelledSet) -> "LeafModel":
        probs = array(
            *[
                count_if(col("label") == label) / count("*")
                for label in training.classes
            ]
        )
        leaves = (
            fitted.transform(with_mllib_features(training.points))
            .groupBy("leaf")
            .agg(probs.alias("chances"))
        )
        return cls(fitted, Lookup.of(leaves, ["leaf"]), training.classes)

    def predict(self, points: DataFrame) -> DataFrame:
        leaf_assignments = self.fitted.transform(with_mllib_features(points)).select(
            *points.columns, "leaf"
        )
        return _with_prediction(
            self.leaves.attach(leaf_assignments, spread_by="id"),
            self.classes,
            points.columns,
        )


@dataclass(frozen=True)
class LogisticModel:
    """Applies the weights from :func:`fit_weights` as SQL expressions. Predictions include ``probability``."""

    weights: np.ndarray
    classes: Sequence[int]

    def predict(self, points: DataFrame) -> DataFrame:
        margins = ["0D"] * (len(self.classes) - len(self.weights)) + [
            " + ".join(
                [
                    *(
                        f"{weight!r}D * vector[{i}]"
                        for i, weight in enumerate(coefficients)
                    ),
                    f"{intercept!r}D",
                ]
            )
            for *coefficients, intercept in self.weights.tolist()
        ]
        class_indices = range(len(margins))
        odds = array(
            *[exp(col("margins")[i] - array_max("margins")) for i in class_indices]
        )
        probs = array(
            *[
                col("odds")[i] / sum(col("odds")[j] for j in class_indices)
                for i in class_indices
            ]
        )
        scored = points.withColumn(
            "margins", expr(f"array({', '.join(margins)})")
        ).withColumn("odds", odds)
        return _with_prediction(
            scored.withColumn("chances", probs), self.classes, points.columns
        )


@dataclass(frozen=True)
class MarginModel:
    """Decision functions over kernel features: one for binary classification, one-vs-rest for multiclass.

    Predictions include ``margin``: the decision value of the higher label (binary) or predicted class (multiclass).
    """

    decisions: KernelMap
    intercepts: Sequence[float]
    classes: Sequence[int]

    def predict(self, points: DataFrame) -> DataFrame:
        margins = zip_with(
            "margins",
            lit(list(self.intercepts)),
            lambda value, intercept: value + intercept,
        )
        class_index = (
            col("margin") > 0
            if len(self.classes) == 2
            else array_position(margins, col("margin")) - 1
        )
        return (
            points.withColumn("margins", self.decisions.apply("vector"))
            .withColumn("margin", array_max(margins))
            .withColumn("prediction", lit(list(self.classes))[class_index.cast("int")])
            .drop("margins")
        )


@dataclass(frozen=True)
class VoteModel:
    """Approximate k-NN with unweighted voting. Searches ``probes`` cells, by default enough for high recall."""

    index: NeighbourIndex
    probes: int | None = None

    @classmethod
    def of(
        cls,
        training_points: DataFrame,
        k: int,
        probes: int | None = None,
        folder: str | None = None,
    ) -> "VoteModel":
        return cls(
            NeighbourIndex.build(training_points, k, KNN_CELL_SIZES, folder), probes
        )

    def voters(self, points: DataFrame) -> DataFrame:
        """Return the ranked approximate nearest neighbours of each point."""
        return self.index.approximate(points, self.index.max_k, self.probes)

    def recall(self, points: DataFrame) -> DataFrame:
        """Compute the mean recall against an exact search, and the fraction of points with perfect recall."""
        # Use a coarser index: exact search replicates a query to every cell in range, and k-NN cells are small and many.
        exact_index = NeighbourIndex.build(
            self.index.members, self.index.max_k, EXACT_SIZES
        )
        kth_distances = (
            exact_index.exact(points, exact_index.max_k)
            .groupBy("id")
            .agg(F.max("distance").alias("limit"))
        )
        is_nearest = (col("distance") <= col("limit") + 1e-9).cast("int")
        recalls = (
            self.voters(points)
            .join(kth_distances, "id")
            .groupBy("id")
            .agg(avg(is_nearest).alias("share"))
        )
        return recalls.agg(
            avg("share").alias("recall"), avg(floor("share")).alias("exact_votes")
        )

    def votes(self, points: DataFrame) -> DataFrame:
        """Return only the ``id`` and ``prediction`` of each point, or no rows if the training set was empty."""
        return majority_vote(self.voters(points)).drop("votes")

    def predict(self, points: DataFrame) -> DataFrame:
        return points.join(self.votes(points), "id", "left").fillna({"prediction": 0})


@dataclass(frozen=True)
class Classifier(ABC):
    def fit(self, training: LabelledSet, seed: int) -> Model:
        if len(training.classes) < 2:
            return ConstantModel(max(training.classes, default=0))
        return self._fit(training, seed)

    @abstractmethod
    def _fit(self, training: LabelledSet, seed: int) -> Model:
        """Fit a model on a training set with at least two classes."""

    def describe(self) -> str:
        """Format the hyperparameters as a string, such as ``penalty=l2, c=1.0``."""
        return ", ".join(
            f"{name}={value}"
            for name, value in asdict(self).items()
            if value is not None
        )


def _fit_mllib(estimator: Estimator, training: LabelledSet) -> ProbabilityModel:
    with _tree_fit_semaphore:
        return ProbabilityModel(estimator.fit(training.for_mllib()), training.classes)


@dataclass(frozen=True)
class NearestNeighbours(Classifier):
    """A majority vote of the ``k`` nearest training points, with ties broken by the lowest label."""

    k: int = 5
    probes: int | None = None

    def _fit(self, training: LabelledSet, seed: int) -> VoteModel:
        return VoteModel.of(training.points, self.k, self.probes)


@dataclass(frozen=True)
class DecisionTree(Classifier):
    """A decision tree using Gini impurity.

    Splits are learned from at most ``max_training_rows`` rows. Leaf probabilities are computed from all rows.
    """

    depth: int = MAX_TREE_DEPTH
    max_training_rows: int = MAX_TREE_ROWS

    def _fit(self, training: LabelledSet, seed: int) -> LeafModel:
        tree = DecisionTreeClassifier(
            maxDepth=self.depth, cacheNodeIds=True, leafCol="leaf", seed=seed
        )
        return LeafModel.of(
            _fit_mllib(tree, training.at_most(self.max_training_rows, seed)).fitted,
            training,
        )


@dataclass(frozen=True)
class RandomForest(Classifier):
    """A random forest using Gini impurity, fitted on bootstrap samples of at most ``max_training_rows`` rows.

    Each split considers ``sqrt(n_features)`` features.
    """

    trees: int = 10
    depth: int = MAX_TREE_DEPTH
    leaf_size: int = 1
    max_training_rows: int = MAX_TREE_ROWS

    def _fit(self, training: LabelledSet, seed: int) -> ProbabilityModel:
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_size,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=seed,
        )
        return _fit_mllib(forest, training.at_most(self.max_training_rows, seed))


@dataclass(frozen=True)
class Logistic(Classifier):
    """Binary or multinomial logistic regression, minimizing ``c`` times the summed log loss plus a weight penalty.

    The penalty is ``l1``, the sum of absolute weights, or ``l2``, half the sum of squared weights.
    """

    penalty: str = "l2"
    c: float = 1.0

    def _fit(self, training: LabelledSet, seed: int) -> LogisticModel:
        return fit_logistic([self], training)[0]


def fit_logistic(
    configs: Sequence[Logistic], training: LabelledSet
) -> list[LogisticModel]:
    """Fit several logistic models to convergence in shared passes over the data. Requires at least two classes."""
    penalties = [
        {"l1": (1 / config.c, 0.0), "l2": (0.0, 1 / config.c)}[config.penalty]
        for config in configs
    ]
    indexed_points = training.points.withColumn("place", training.class_place())
    fitted_weights = fit_weights(
        indexed_points, list(training.counts.values()), penalties
    )
    return [LogisticModel(weights, training.classes) for weights in fitted_weights]


@dataclass(frozen=True)
class RbfSvm(Classifier):
    """A support vector machine whose RBF kernel is approximated using ``landmarks`` training points.

    Training runs until convergence, or stops with a warning after ``max_passes`` iterations.
    """

    c: float = 1.0
    landmarks: int = N_LANDMARKS
    max_passes: int = 1000

    def _fit(self, training: LabelledSet, seed: int) -> MarginModel:
        if training.size * self.landmarks <= _VALUES_OF_A_LARGE_MACHINE:
            return self._fit_classes(training, seed, together=True)
        with _large_svm_lock:
            model = self._fit_classes(training, seed, together=False)
            release_shuffles(training.points.sparkSession)
        return model

    def _fit_classes(
        self, training: LabelledSet, seed: int, together: bool
    ) -> MarginModel:
        kernel = KernelMap.fit(training.points, self.landmarks, seed)
        kernel_features = materialize(
            training.points.select(
                array_to_vector(kernel.apply("vector")).alias("features"), "label"
            )
        )

        def fit_one_vs_rest(label: int) -> tuple[np.ndarray, float]:
            svm = LinearSVC(
                regParam=1 / (self.c * training.size), standardization=False, tol=1e-4
            )
            examples = kernel_features.withColumn(
                "label", (col("label") == label).cast("double")
            )
            fitted = svm.setMaxIter(self.max_passes).fit(examples)
            if fitted.summary().totalIterations >= self.max_passes:
                warnings.warn(
                    f"The SVM for label {label} stopped after {self.max_passes} passes",
                    ConvergenceWarning,
                )
            return fitted.coefficients.toArray(), fitted.intercept

        classes = training.classes
        jobs = [
            partial(fit_one_vs_rest, label)
            for label in (classes[1:] if len(classes) == 2 else classes)
        ]
        results = (
            run_concurrently(kernel_features.sparkSession, jobs)
            if together
            else [job() for job in jobs]
        )
        weights, intercepts = zip(*results)
        return MarginModel(
            kernel.followed_by(np.column_stack(weights)), intercepts, classes
        )
