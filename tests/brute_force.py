"""Single-machine reference implementations of the statistics and models, used to validate the Spark jobs."""

import math
from statistics import NormalDist

import numpy as np

NORMAL = NormalDist()


def f_upper_tail(f: float, df1: float, df2: float) -> float:
    """Compute P(F > f) by integrating the density of sqrt(F), which is smooth for all degrees of freedom."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    u = (nodes + 1) / 2
    root = math.sqrt(f) + u / (1 - u)
    log_norm = (
        math.lgamma((df1 + df2) / 2)
        - math.lgamma(df1 / 2)
        - math.lgamma(df2 / 2)
        + df1 / 2 * math.log(df1 / df2)
    )
    density = 2 * np.exp(
        log_norm
        + (df1 - 1) * np.log(root)
        - (df1 + df2) / 2 * np.log1p(df1 * root**2 / df2)
    )
    return float(np.sum(weights / 2 * density / (1 - u) ** 2))


def t_two_sided(t: float, df: float) -> float:
    return f_upper_tail(t * t, 1, df)


def pooled_t(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    df = len(a) + len(b) - 2
    variance = (len(a) * a.var() + len(b) * b.var()) / df
    t = (a.mean() - b.mean()) / math.sqrt(variance * (1 / len(a) + 1 / len(b)))
    return t, t_two_sided(t, df)


def simple_linear_regression(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    design = np.column_stack([np.ones(len(x)), x])
    estimates, (residual_ss,), *_ = np.linalg.lstsq(design, y)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * residual_ss / (len(x) - 2)
    )
    stats = {
        "n": len(x),
        "r_squared": 1 - residual_ss / (len(y) * y.var()),
        "pearson_r": np.corrcoef(x, y)[0, 1],
    }
    for term, estimate, std_error in zip(("intercept", "slope"), estimates, std_errors):
        t = estimate / std_error
        stats |= {
            term: estimate,
            f"{term}_se": std_error,
            f"{term}_t": t,
            f"{term}_p": t_two_sided(t, len(x) - 2),
        }
    return stats | {"f_stat": stats["slope_t"] ** 2}


def skewness_score(values: np.ndarray) -> float:
    n = len(values)
    y = (
        np.mean((values - values.mean()) ** 3)
        / values.std() ** 3
        * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    )
    beta = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (beta - 1)) - 1
    return math.asinh(y / math.sqrt(2 / (w_squared - 1))) / math.sqrt(
        math.log(w_squared) / 2
    )


def kurtosis_score(values: np.ndarray) -> float:
    n = len(values)
    kurtosis = np.mean((values - values.mean()) ** 4) / values.var() ** 2
    x = (
        (kurtosis - 3 * (n - 1) / (n + 1))
        * (n + 1)
        * math.sqrt((n + 3) * (n + 5) / (24 * n * (n - 2) * (n - 3)))
    )
    beta = (
        216
        * (n**2 - 5 * n + 2) ** 2
        * (n + 3)
        * (n + 5)
        / (((n + 7) * (n + 9)) ** 2 * n * (n - 2) * (n - 3))
    )
    a = 6 + 16 / beta + 8 * math.sqrt(beta + 4) / beta
    return (
        1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) * math.sqrt(9 * a / 2)


def shapiro_w(values: np.ndarray) -> float:
    """Compute the Shapiro-Wilk W from the full vector of Royston's weights. Requires more than five values."""
    n = len(values)
    scores = np.array(
        [NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    tail_weights = scores[-2:] / np.linalg.norm(scores) + [
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5),
        np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5),
    ]
    inner_weights = (
        scores[2:-2]
        * math.sqrt(1 - 2 * tail_weights @ tail_weights)
        / np.linalg.norm(scores[2:-2])
    )
    return (
        np.concatenate([-tail_weights[::-1], inner_weights, tail_weights])
        @ np.sort(values)
    ) ** 2 / (n * values.var())


def nearest_neighbours(
    queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's k nearest ids and distances, breaking ties at nine decimals by the smaller id."""
    neighbours = []
    for query in queries:
        distances = np.sqrt(((candidates - query) ** 2).sum(axis=1))
        top_k = np.lexsort((ids, distances.round(9)))[:k]
        neighbours.append((ids[top_k], distances[top_k]))
    return np.array([ids for ids, _ in neighbours]), np.array(
        [distances for _, distances in neighbours]
    )


def standardize(features: np.ndarray, reference: np.ndarray) -> np.ndarray:
    non_constant = reference.min(axis=0) < reference.max(axis=0)
    return np.where(
        non_constant,
        (features - reference.mean(axis=0))
        / np.where(non_constant, reference.std(axis=0), 1),
        0.0,
    )


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def least_squares(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray
) -> np.ndarray:
    return (
        with_intercept(test_features)
        @ np.linalg.lstsq(with_intercept(features), labels, rcond=1e-10)[0]
    )


def lasso(features: np.ndarray, labels: np.ndarray, alpha: float) -> np.ndarray:
    """Fit lasso coefficients for standardized features using coordinate descent."""
    gram = features.T @ features / len(labels)
    xty = features.T @ labels / len(labels)
    weights = np.zeros(len(gram))
    for _ in range(2000):
        for j in np.flatnonzero(np.diag(gram)):
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / gram[j, j]
    return weights


def logistic(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray, binary: bool
) -> np.ndarray:
    """Predict probabilities of the observed classes with L2 logistic regression (C = 1), fit by damped Newton steps.

    A binary model has weights for the higher label only; a multinomial model has weights for every label.
    """
    design = with_intercept(features)
    targets = labels[:, None] == np.unique(labels)
    trainable = range(binary, targets.shape[1])
    weights = np.zeros((targets.shape[1], design.shape[1]))
    penalized = np.arange(design.shape[1]) > 0

    def predict_proba(x: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(x @ weights.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(25):
        p = predict_proba(design)
        gradient = ((p - targets).T @ design + weights * penalized)[trainable]
        hessian = np.block(
            [
                [
                    design.T * (p[:, a] * ((a == b) - p[:, b])) @ design
                    for b in trainable
                ]
                for a in trainable
            ]
        )
        hessian += np.diag(np.tile(penalized, len(trainable)) + 1e-9)
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(gradient.shape)
        weights[trainable] -= step / max(abs(step).max(), 1)
    assert abs(gradient).max() < 1e-6
    return predict_proba(with_intercept(test_features))


def auc(y_true: np.ndarray, y_score: np.ndarray) -> float:
    negatives = y_score[y_true == 0]
    return np.mean(
        [
            np.mean(np.sign(positive - negatives) + 1) / 2
            for positive in y_score[y_true == 1]
        ]
    )


def r_squared(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    return 1 - np.mean((y_true - y_pred) ** 2) / np.var(y_true)
