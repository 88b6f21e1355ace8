"""A logistic model over sparse yes-or-no features, small enough for one machine.

It is fitted on a bounded sample; everything that grows with the corpus stays in Spark.
"""

from __future__ import annotations

import numpy as np

_STEPS = 400
_RATE = 1.0


class Sample:
    """Rows of feature numbers, stored as one flat array and the row of each entry."""

    def __init__(self, rows: list[np.ndarray]):
        self.count = len(rows)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.feature = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling_features(sample: Sample, label: np.ndarray, used: np.ndarray, dims: int, most: int) -> np.ndarray:
    """The features whose presence differs most between the classes, by log odds times standard error."""
    entry = used[sample.row]
    with_label = np.bincount(sample.feature[entry & label[sample.row]], minlength=dims) + 0.5
    without = np.bincount(sample.feature[entry & ~label[sample.row]], minlength=dims) + 0.5
    yes, no = max(1, int(label[used].sum())), max(1, int((~label)[used].sum()))
    score = np.abs(np.log(with_label / yes) - np.log(without / no)) / np.sqrt(1 / with_label + 1 / without)
    return np.sort(np.argsort(-score, kind="stable")[:most])


def fit(
    sample: Sample, extra: np.ndarray, label: np.ndarray, used: np.ndarray, dims: int, most: int = 1024, penalty: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all features, and of the ``extra`` dense columns followed by the constant.

    Only rows marked in ``used`` count.  Gradients are scaled by their running size.
    """
    chosen = _telling_features(sample, label, used, dims, most)
    place = np.full(dims, -1)
    place[chosen] = np.arange(len(chosen))
    keep = used[sample.row] & (place[sample.feature] >= 0)
    rows, columns = sample.row[keep], place[sample.feature[keep]]
    dense = np.column_stack([extra, np.ones(sample.count)])
    weights, size = np.zeros(len(chosen) + dense.shape[1]), np.full(len(chosen) + dense.shape[1], 1e-8)
    total = max(1, int(used.sum()))
    for _ in range(_STEPS):
        sparse, solid = weights[: len(chosen)], weights[len(chosen) :]
        guess = logistic(np.bincount(rows, sparse[columns], sample.count) + np.einsum("ij,j", dense, solid))
        error = np.where(used, guess - label, 0) / total
        slope = np.concatenate([np.bincount(columns, error[rows], len(chosen)), np.einsum("ij,i", dense, error)]) + penalty * weights
        size += slope**2
        weights = weights - _RATE * slope / np.sqrt(size)
    out = np.zeros(dims)
    out[chosen] = weights[: len(chosen)]
    return out, weights[len(chosen) :]


def predict(sample: Sample, extra: np.ndarray, weights: np.ndarray, dense: np.ndarray) -> np.ndarray:
    columns = np.column_stack([extra, np.ones(sample.count)])
    return logistic(np.bincount(sample.row, weights[sample.feature], sample.count) + np.einsum("ij,j", columns, dense))


def fit_chain(sample: Sample, labels: list[np.ndarray], dims: int, folds: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """One model per category; each also sees the earlier categories' probabilities.

    Those come from models that did not see the row (out of fold), so a later model
    learns how far to trust them.
    """
    fold = np.arange(sample.count) % folds
    chain, earlier = [], np.zeros((sample.count, 0))
    for k, label in enumerate(labels):
        chain.append(fit(sample, earlier, label, np.ones(sample.count, bool), dims))
        if k + 1 < len(labels):
            held_out = np.zeros(sample.count)
            for f in range(folds):
                held_out[fold == f] = predict(sample, earlier, *fit(sample, earlier, label, fold != f, dims))[fold == f]
            earlier = np.column_stack([earlier, held_out])
    return chain
