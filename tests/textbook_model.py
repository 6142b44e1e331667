"""Reference pandas and NumPy purchase model, used to validate the Spark implementation."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from milemarker.operators.experiments import CONVERTED
from milemarker.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def encode(df: pd.DataFrame, learned_from: pd.DataFrame) -> pd.DataFrame:
    """Impute and one-hot encode features, using medians and categories from ``learned_from``."""
    features = {
        name: df[name]
        .astype(float)
        .fillna(learned_from[name].astype(float).dropna().median())
        for name in NUMERIC_FEATURES
    }
    for name in CATEGORICAL_FEATURES:
        for category in sorted(set(learned_from[name].fillna("unknown"))):
            features[f"{name}_{category}"] = df[name].fillna("unknown") == category
    return pd.DataFrame(features).astype(float).fillna(0)


@dataclass
class TextbookModel:
    """Class-balanced, L2-penalised logistic regression, solved exactly by Newton's method."""

    means: pd.Series
    deviations: pd.Series
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: pd.DataFrame,
        labels: pd.Series,
        initial_weights: np.ndarray | float = 0,
        iterations: int = 30,
    ) -> "TextbookModel":
        std_devs = features.std(ddof=0).where(features.nunique() > 1, 0)
        model = cls(
            features.mean(), std_devs, initial_weights + np.zeros(features.shape[1] + 1)
        )
        design_matrix = model.design(features)
        sample_weights = (
            len(labels) / 2 / labels.map(labels.value_counts())
        ).to_numpy()
        penalty = np.diag([1.0] * features.shape[1] + [0.0])
        for _ in range(iterations):
            probs = model.score(features)
            gradient = (
                design_matrix.T @ (sample_weights * (probs - labels))
                + penalty @ model.weights
            )
            hessian = (
                design_matrix.T * (sample_weights * probs * (1 - probs)) @ design_matrix
                + penalty
            )
            model.weights -= np.linalg.solve(hessian, gradient)
        return model

    def design(self, features: pd.DataFrame) -> np.ndarray:
        """Return the design matrix: standardised features, then an intercept column of ones."""
        scaled = (features - self.means) / self.deviations.replace(0, np.inf)
        return np.column_stack([scaled, np.ones(len(features))])

    def score(self, features: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.design(features) @ self.weights))


def auc(scores: np.ndarray, labels: pd.Series) -> float:
    """Compute the area under the ROC curve by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean(np.sign(differences)) + 1) / 2


def decile_rates(df: pd.DataFrame, scores: np.ndarray) -> tuple[float, float]:
    """Return the conversion rates of the top and bottom score deciles."""
    ranked_df = df.assign(score=scores).sort_values(
        ["score", "user_id"], ascending=[False, True]
    )
    decile_size = -(-len(df) // 10)
    return (
        ranked_df[CONVERTED].head(decile_size).mean(),
        ranked_df[CONVERTED].tail(decile_size).mean(),
    )
