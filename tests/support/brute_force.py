"""Single-node reference implementations for validating models fitted in Spark."""

import numpy as np
import pandas as pd


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pos_scores = scores[labels == 1][:, None]
    neg_scores = scores[labels == 0]
    return float(np.mean((pos_scores > neg_scores) + 0.5 * (pos_scores == neg_scores)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class ExactLogistic:
    """Logistic regression that minimises class-balanced log loss plus an L2 penalty by Newton's method."""

    def __init__(self, rows: pd.DataFrame, features) -> None:
        values = rows[list(features)].astype(float)
        self.medians = values.median()
        self.means = values.fillna(self.medians).mean()
        self.spreads = values.fillna(self.medians).std(ddof=0).replace(0, 1)
        self.x = self._design(rows)
        self.y = rows["is_high_risk"].to_numpy(float)
        self.row_weights = 0.5 / np.where(self.y == 1, self.y.mean(), 1 - self.y.mean())

        penalty = np.diag([0.0] + [1.0] * len(self.medians))
        self.weights = np.zeros(len(penalty))
        for _ in range(100):
            p = sigmoid(self.x @ self.weights)
            gradient = (
                self.x.T @ (self.row_weights * (p - self.y)) + penalty @ self.weights
            )
            hessian = (
                self.x.T @ (self.x * (self.row_weights * p * (1 - p))[:, None])
                + penalty
            )
            step = np.linalg.solve(hessian, gradient)
            self.weights = min(
                (self.weights - step / 2**k for k in range(8)), key=self.objective
            )

    def objective(self, weights: np.ndarray) -> float:
        losses = np.logaddexp(0, (1 - 2 * self.y) * (self.x @ weights))
        return self.row_weights @ losses + weights[1:] @ weights[1:] / 2

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return sigmoid(self._design(rows) @ self.weights)

    def _design(self, rows: pd.DataFrame) -> np.ndarray:
        imputed = rows[self.medians.index].astype(float).fillna(self.medians)
        return np.c_[np.ones(len(rows)), (imputed - self.means) / self.spreads]


def scale_rfm(rfm: pd.DataFrame) -> pd.DataFrame:
    """Scale recency, log frequency and log monetary by median and IQR, dropping rows with nulls."""
    features = pd.concat(
        [rfm["recency"], np.log1p(rfm[["frequency", "monetary"]])], axis=1
    )
    iqr = (features.quantile(0.75) - features.quantile(0.25)).replace(0, 1)
    return ((features - features.median()) / iqr).dropna()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def run_lloyd_kmeans(points: np.ndarray, centroids) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return each point's cluster and squared distance."""
    centroids = np.array(centroids, dtype=float)
    assignments = None
    while True:
        distances = squared_distances(points, centroids)
        if np.array_equal(assignments, distances.argmin(axis=1)):
            return assignments, distances.min(axis=1)
        assignments = distances.argmin(axis=1)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)


def best_kmeans_cost(points: np.ndarray, n_clusters: int, n_init: int = 30) -> float:
    rng = np.random.default_rng(0)
    initial_centroids = (
        rng.choice(points, n_clusters, replace=False) for _ in range(n_init)
    )
    return min(
        run_lloyd_kmeans(points, centroids)[1].sum() for centroids in initial_centroids
    )
