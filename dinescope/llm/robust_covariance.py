"""Minimum covariance determinant (MCD) estimation per cohort, using only DataFrame operations.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with deterministic initialization (Hubert,
Rousseeuw and Verdonck, 2012). Ridge regularization (Boudt et al., 2020) keeps the covariance from
becoming singular when a feature is constant over most of a cohort.

Each point has a `cohort` and a feature array `x`. Each estimate has a `cohort`, `centre` and
`precision`, the inverse covariance in row-major order. Every iteration scans all points and uses
map-side aggregation, so there is no limit on the size or number of cohorts.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinescope.llm.common.steps import store
from dinescope.operators.joins import lookup_join, union_all

# An estimate has converged when a C-step lowers its log-determinant by less than this.
CONVERGENCE_TOLERANCE = 0.01
# Number of histogram bins per unit of log(1 + squared distance), used to rank points.
_DISTANCE_BINS = 64


def fit_mcd(
    points: DataFrame, ridge: Sequence[float], support_fraction: float
) -> DataFrame:
    """Fit each cohort on the `support_fraction` of points that minimizes the covariance determinant.

    `ridge` is the standard deviation added to each dimension. C-steps run on each initial estimate
    until convergence, which is guaranteed because the ridge bounds the determinant from below.
    """
    active = store(_initial_estimates(points, ridge))
    converged = []
    while not converged or not active.isEmpty():
        updated = store(_run_c_step(points, active, ridge, support_fraction))
        converged.append(updated.filter("converged"))
        active = updated.filter("NOT converged")
    best = F.min(F.struct("log_det", "start", "centre", "precision")).alias("best")
    best_estimates = union_all(converged).groupBy("cohort").agg(best)
    return store(
        best_estimates.select("cohort", "best.centre", "best.precision", "best.log_det")
    )


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `x`, given `centre` and `precision`."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}]"
        f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.expr(f"greatest({' + '.join(terms)}, 0D)")


def estimated_covariance(n_dims: int) -> Column:
    """Invert `precision` to get the covariance matrix in row-major order."""
    return _invert_matrix(F.col("precision"), n_dims)["precision"]


def with_distance(df: DataFrame, variance_exprs: Sequence[str]) -> DataFrame:
    """Add the Mahalanobis `distance` of `x`, given `centre` and `covariance`; null if `x` is null.

    `variance_exprs` are SQL expressions added to the diagonal for rows with a non-null `x`. The
    matrix is augmented with `x - centre`, so Gaussian elimination leaves the negated squared
    distance in the bottom-right entry (the Schur complement).
    """
    n_dims = len(variance_exprs)
    passthrough_cols = df.columns

    def entry_sql(i: int, j: int) -> str:
        if j == n_dims:
            return "0D" if i == n_dims else f"x[{i}] - centre[{i}]"
        diagonal_term = f" + if(x IS NULL, NULL, {variance_exprs[i]})" if i == j else ""
        return f"covariance[{i * n_dims + j}]{diagonal_term}"

    def triu_indices(start: int) -> Iterable[tuple[int, int]]:
        return combinations_with_replacement(range(start, n_dims + 1), 2)

    df = df.select(
        *passthrough_cols,
        *(F.expr(f"{entry_sql(i, j)} AS _a{i}_{j}") for i, j in triu_indices(0)),
    )
    for k in range(n_dims):
        submatrix = (
            F.expr(f"_a{i}_{j} - _a{k}_{i} * _a{k}_{j} / _a{k}_{k} AS _a{i}_{j}")
            for i, j in triu_indices(k + 1)
        )
        df = df.select(*passthrough_cols, *submatrix)
    return df.select(
        *passthrough_cols, F.sqrt(F.abs(f"_a{n_dims}_{n_dims}")).alias("distance")
    )


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series for the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(500)
    )
    return sum(map(math.exp, log_terms))


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        too_low = chi_squared_cdf(mid, dof) < probability
        low, high = (mid, high) if too_low else (low, mid)
    return high


def _initial_estimates(points: DataFrame, ridge: Sequence[float]) -> DataFrame:
    """Build three initial estimates per cohort: mean/variance, median/IQR and median/ridge only."""
    dims = range(len(ridge))
    summary = points.groupBy("cohort").agg(
        *(F.expr(f"avg(x[{i}]) AS mean{i}") for i in dims),
        *(F.expr(f"var_pop(x[{i}]) AS variance{i}") for i in dims),
        *(
            F.expr(f"approx_percentile(x[{i}], array(.25, .5, .75), 1000) AS q{i}")
            for i in dims
        ),
    )

    def build_estimate(centre_template: str, variance_template: str) -> Column:
        diagonal = [
            f"1 / ({variance_template.format(i)} + {ridge[i] ** 2!r}D)" for i in dims
        ]
        precision = (diagonal[i] if i == j else "0D" for i, j in product(dims, dims))
        return F.struct(
            _array_expr(centre_template.format(i) for i in dims).alias("centre"),
            _array_expr(precision).alias("precision"),
        )

    estimates = F.array(
        build_estimate("mean{0}", "variance{0}"),
        build_estimate("q{0}[1]", "pow((q{0}[2] - q{0}[0]) / 1.349, 2)"),
        build_estimate("q{0}[1]", "0D"),
    )
    return summary.select(
        "cohort", F.posexplode(estimates).alias("start", "estimate")
    ).select("cohort", "start", "estimate.*", F.lit(math.inf).alias("log_det"))


def _run_c_step(
    points: DataFrame,
    estimates: DataFrame,
    ridge: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Run one C-step: recompute each estimate's mean and covariance from its nearest points.

    Moments are aggregated into narrow distance bins, which finds the nearest points and their
    moments in one pass without sorting the points. The bin at the cutoff gets a fractional weight.
    """
    n_dims, dims = len(ridge), range(len(ridge))
    moments = {f"m{i}": f"x[{i}]" for i in dims}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(dims, 2)
    }
    group_cols = ["cohort", "start", "log_det"]
    bins = (
        lookup_join(points, estimates, "cohort")
        .groupBy(
            *group_cols,
            F.floor(F.log1p(squared_distance(n_dims)) * _DISTANCE_BINS).alias("shell"),
        )
        .agg(
            *(
                F.expr(f"sum({term}) AS {name}")
                for name, term in {"n": "1", **moments}.items()
            )
        )
    )

    estimate_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("n").over(estimate_window.orderBy("shell")) - F.col("n")
    remaining_count = (
        F.ceil(F.sum("n").over(estimate_window) * support_fraction) - preceding_count
    )
    means = (
        bins.withColumn("share", F.least(remaining_count / F.col("n"), F.lit(1.0)))
        .filter("share > 0")
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"sum(share * {name}) / sum(share * n) AS {name}")
                for name in moments
            )
        )
    )

    # Rescale the subset's covariance so that it estimates that of the full normal distribution.
    consistency_factor = support_fraction / chi_squared_cdf(
        chi_squared_quantile(support_fraction, n_dims), n_dims + 2
    )
    covariance = _array_expr(
        f"{consistency_factor!r}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        f" + {(i == j) * ridge[i] ** 2!r}D"
        for i, j in product(dims, dims)
    )
    centre = _array_expr(f"m{i}" for i in dims).alias("centre")
    inverted = means.select(
        *group_cols, centre, _invert_matrix(covariance, n_dims).alias("inverse")
    )
    converged = (
        F.col("log_det") - F.col("inverse.log_det") < CONVERGENCE_TOLERANCE
    ).alias("converged")
    return inverted.select("cohort", "start", "centre", "inverse.*", converged)


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Invert a positive definite matrix with the sweep operator, returning `precision` and `log_det`."""

    def sweep(acc: Column, k: Column) -> Column:
        entries = acc["entries"]
        pivot = entries[k * n_dims + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i, j = F.floor(index / n_dims), index % n_dims
            eliminated = (
                entry - entries[i * n_dims + k] * entries[k * n_dims + j] / pivot
            )
            scaled = F.when(i == j, -1 / pivot).otherwise(entry / pivot)
            return F.when((i == k) | (j == k), scaled).otherwise(eliminated)

        return build_state(
            F.transform(entries, update_entry), acc["log_det"] + F.log(pivot)
        )

    def build_state(
        entries: Column, log_det: Column, field_name: str = "entries"
    ) -> Column:
        return F.struct(entries.alias(field_name), log_det.alias("log_det"))

    def finalize(acc: Column) -> Column:
        return build_state(
            F.transform(acc["entries"], lambda x: -x), acc["log_det"], "precision"
        )

    return F.aggregate(
        F.lit(list(range(n_dims))), build_state(matrix, F.lit(0.0)), sweep, finalize
    )


def _array_expr(entries: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(entries)})")
