"""Means and covariances from a single aggregation, with scaling, PCA and OLS derived from them.

The driver only solves a feature-by-feature matrix, regardless of the number of rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variance below this threshold, in standardized units, is treated as floating-point noise.
_ZERO_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Scaler:
    """Standardizes features to zero mean and unit population variance. Constants become 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def columns(self) -> list[Column]:
        """Return one standardized column per feature, in feature order."""
        feature_stats = zip(self.features, self.means, self.deviations, strict=True)
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in feature_stats
        ]

    def vector(self) -> Column:
        """Return the standardized features as one array column."""
        return F.array(*self.columns())


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. If `unique` is false, other coefficients fit equally well."""

    intercept: float
    slopes: dict[str, float]
    r_squared: float | None
    unique: bool

    def prediction(self) -> Column:
        """Return the fitted value as an expression. Requires an input column for each slope."""
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance matrix of a set of feature columns."""

    features: tuple[str, ...]
    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Moments":
        """Compute the moments of the given columns, which must not contain nulls.

        Values are shifted by the first row before summing. This avoids catastrophic cancellation
        with large means and small variances, and gives a constant column a variance of exactly 0.
        """
        num_features = len(features)
        numeric_df = df.selectExpr(
            *(f"CAST({name} AS double) AS {name}" for name in features)
        )
        origin = numeric_df.first()
        if origin is None:
            return cls(
                tuple(features),
                0,
                np.zeros(num_features),
                np.zeros((num_features, num_features)),
            )
        offsets = [
            f"({name} - ({value!r}D))" for name, value in origin.asDict().items()
        ]
        upper = np.triu_indices(num_features)
        products = [f"{offsets[i]} * {offsets[j]}" for i, j in zip(*upper, strict=True)]
        sum_exprs = ", ".join(f"sum({term})" for term in offsets + products)
        count, totals = numeric_df.selectExpr(
            "count(*)", f"array({sum_exprs}) AS totals"
        ).first()

        shift = np.array(totals[:num_features]) / count
        mean_products = np.zeros((num_features, num_features))
        mean_products[upper] = mean_products.T[upper] = (
            np.array(totals[num_features:]) / count
        )
        return cls(
            tuple(features),
            count,
            shift + tuple(origin),
            mean_products - np.outer(shift, shift),
        )

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(self.covariance.diagonal().clip(min=0))

    @property
    def correlation(self) -> np.ndarray:
        """The covariance matrix of the standardized features."""
        scale = np.where(self.deviations > 0, self.deviations, 1.0)
        return self.covariance / np.outer(scale, scale)

    def scaler(self) -> Scaler:
        return Scaler(
            self.features, tuple(self.means.tolist()), tuple(self.deviations.tolist())
        )

    def principal_components(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the PCA variances (descending) and axes (one per row) of the scaled features.

        Each axis is oriented so its largest loading is positive. Zero-variance axes are all zeros.
        """
        variances, eigenvectors = np.linalg.eigh(self.correlation)
        variances = variances[::-1]
        axes = eigenvectors.T[::-1]
        nonzero = variances > _ZERO_VARIANCE_TOLERANCE
        signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
        return np.where(nonzero, variances, 0.0), np.where(
            nonzero[:, None], axes * signs[:, None], 0.0
        )

    def regress_last(self) -> LinearFit:
        """Regress the last feature on the others by ordinary least squares."""
        predictor_corr = self.correlation[:-1, :-1]
        target_corr = self.correlation[:-1, -1]
        scaled_slopes, _, rank, _ = np.linalg.lstsq(
            predictor_corr, target_corr, rcond=_ZERO_VARIANCE_TOLERANCE
        )
        *stddevs, target_stddev = self.deviations
        slopes = scaled_slopes * target_stddev / [stddev or 1.0 for stddev in stddevs]
        return LinearFit(
            intercept=float(self.means[-1] - slopes @ self.means[:-1]),
            slopes=dict(zip(self.features[:-1], slopes.tolist(), strict=True)),
            r_squared=float(scaled_slopes @ target_corr) if target_stddev else None,
            unique=bool(rank == len(slopes)),
        )
