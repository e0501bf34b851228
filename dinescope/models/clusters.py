"""K-means clustering of neighbourhoods by dining pattern, with reporting and model persistence."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.functions.numbers import rounded_ratio_half_even
from dinescope.models.features import (
    FEATURES,
    NEIGHBOURHOOD_KEYS,
    FeatureSpace,
    drop_incomplete_features,
    vote_threshold,
)
from dinescope.operators.kmeans import (
    DEFAULT_SEED,
    DEFAULT_STARTS,
    fit_kmeans,
    with_cluster,
)
from dinescope.operators.moments import Moments, Scaler
from dinescope.operators.ordering import top_n_per_group
from dinescope.operators.silhouettes import silhouettes
from dinescope.sources.files import is_committed
from dinescope.sources.tables import read_table, create_local_dataframe, table_path

# Display names of the four clusters, mapped to their feature profiles: high (1), somewhat
# high (0.5) or low (-1). Omitted features are about average.
PROFILES = {
    "Premium Dining Hubs": {"avg_cost": 1, "avg_rating": 1, "pct_book_table": 1},
    "IT Corridor Food Courts": {
        "pct_online_order": 1,
        "avg_votes": 0.5,
        "cuisine_diversity": 0.5,
    },
    "Local Neighbourhood Gems": {"avg_cost": -1, "avg_rating": 0.5, "avg_votes": -1},
    "High Traffic Low Satisfaction": {"avg_votes": 1, "avg_rating": -1},
}
DISPLAY_NAMES = tuple(PROFILES)

ASSIGNMENTS_TABLE = "cluster_assignments"
_SCALING_TABLE = "cluster_scaling"
_MEANS_TABLE = "cluster_means"
_SIZES_TABLE = "cluster_sizes"
_CLUSTER_SETTINGS_TABLE = "cluster_settings"
FIT_TABLES = (
    ASSIGNMENTS_TABLE,
    _SCALING_TABLE,
    _MEANS_TABLE,
    _SIZES_TABLE,
    _CLUSTER_SETTINGS_TABLE,
)


def compute_elbow_curve(
    space: FeatureSpace,
    k_values: Sequence[int] = range(2, 11),
    n_init: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the lowest inertia found for each k. The elbow of the curve suggests a good k."""
    n_points = space.moments.count
    valid_k_values = [k for k in k_values if k <= n_points]
    models = fit_kmeans(
        space.rows, space.moments.scaler(), valid_k_values, n_init, seed
    )
    curve = [(k, n_points, model.inertia) for k, model in models.items()]
    return create_local_dataframe(
        space.rows.sparkSession, curve, "k int, points bigint, inertia double"
    )


def fit_cluster_tables(
    space: FeatureSpace, n_clusters: int, n_init: int, seed: int
) -> dict[str, DataFrame]:
    """Fit the clusters and return the `FIT_TABLES`, from which every report can be derived."""
    model = NeighbourhoodClusters.fit(space, n_clusters, n_init, seed)
    schema = "clusters int, starts int, seed bigint"
    return {
        ASSIGNMENTS_TABLE: model.assignments(),
        _SIZES_TABLE: model.sizes(),
        _CLUSTER_SETTINGS_TABLE: create_local_dataframe(
            space.rows.sparkSession, [(n_clusters, n_init, seed)], schema
        ),
        **model.model_tables(),
    }


@dataclass(frozen=True)
class NeighbourhoodClusters:
    """A k-means model fitted to a feature space. `members` holds each point with its `cluster`."""

    space: FeatureSpace
    members: DataFrame
    means: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        space: FeatureSpace,
        n_clusters: int = 4,
        n_init: int = DEFAULT_STARTS,
        seed: int = DEFAULT_SEED,
    ) -> "NeighbourhoodClusters":
        """Fit k-means and assign cluster ids in the order of their matched `DISPLAY_NAMES`."""
        model = fit_kmeans(
            space.rows, space.moments.scaler(), [n_clusters], n_init, seed
        )[n_clusters]
        name_indices = [
            (*DISPLAY_NAMES, None).index(name)
            for name, _ in match_profiles(model.means)
        ]
        model = model.renumbered(np.argsort(name_indices, kind="stable"))
        members = with_cluster(space.points(), model.centres, model.means)
        return cls(space, members, model.means, model.sizes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NeighbourhoodClusters":
        """Rebuild the model from the `assignments` saved in `folder`, without reading fact tables."""
        assignments = read_table(spark, folder, ASSIGNMENTS_TABLE)
        space = FeatureSpace(assignments, Moments.of(assignments, FEATURES))
        centroid = F.array(*(F.avg(F.col("vector")[i]) for i in range(len(FEATURES))))
        cluster_stats = sorted(
            space.points().groupBy("cluster").agg(centroid, F.count("*")).collect()
        )
        return cls(
            space,
            space.points(),
            *(np.array([row[i] for row in cluster_stats]) for i in (1, 2)),
        )

    @property
    def names(self) -> list[str | None]:
        """The display name matched to each cluster, ordered by cluster id."""
        return [name for name, _ in match_profiles(self.means)]

    def assignments(self) -> DataFrame:
        """Return each neighbourhood with its unscaled features and its `cluster`."""
        return self.members.select(*NEIGHBOURHOOD_KEYS, *FEATURES, "cluster")

    def sizes(self) -> DataFrame:
        """Return each cluster's size (`members`) and the total number of `points`."""
        n_points = self.space.moments.count
        rows = [
            (cluster_id, int(size), n_points)
            for cluster_id, size in enumerate(self.counts)
        ]
        return create_local_dataframe(
            self._spark, rows, "cluster int, members bigint, points bigint"
        )

    def profiles(self, names: Sequence[str | None] = DISPLAY_NAMES) -> DataFrame:
        """Return each cluster's name, size and feature means. `names` is indexed by cluster id."""
        # Features have two decimal places, so summing them as integer hundredths is exact.
        scaled_sums = (
            F.sum(F.rint(F.col(f) * 100).cast("bigint")).alias(f) for f in FEATURES
        )
        means = (
            rounded_ratio_half_even(f, F.col("members") * 100, 2).alias(f)
            for f in FEATURES
        )
        return (
            self.members.groupBy("cluster")
            .agg(F.count("*").alias("members"), *scaled_sums)
            .select("cluster", _cluster_name_column(names), "members", *means)
            .orderBy("cluster")
        )

    def top_members(self, limit: int = 5) -> DataFrame:
        """Return one row per cluster listing its top neighbourhoods by average votes."""
        ranked = top_n_per_group(
            self.members, ["cluster"], [F.desc("avg_votes"), *NEIGHBOURHOOD_KEYS], limit
        )
        sorted_members = F.sort_array(
            F.collect_list(F.struct("position", "neighbourhood"))
        )
        return ranked.groupBy("cluster").agg(
            F.max("position").alias("listed"),
            F.array_join(sorted_members["neighbourhood"], " | ").alias(
                "top_neighbourhoods"
            ),
        )

    def zone_crosstab(self) -> DataFrame:
        """Cross-tabulate neighbourhoods by zone and cluster, including zero counts."""
        cluster_ids = range(len(self.counts))
        counts = F.array(
            *(F.count_if(F.col("cluster") == cluster_id) for cluster_id in cluster_ids)
        )
        return (
            self.members.groupBy("zone")
            .agg(
                F.count("*").alias("zone_size"),
                counts.cast("array<bigint>").alias("cells"),
            )
            .select(
                "zone",
                "zone_size",
                F.posexplode("cells").alias("cluster", "neighbourhoods"),
            )
            .selectExpr(
                "cluster",
                "zone",
                "neighbourhoods",
                "zone_size AS zone_neighbourhoods",
                "neighbourhoods / zone_size AS zone_share",
            )
        )

    def silhouettes(self) -> DataFrame:
        """Return each neighbourhood's silhouette coefficient, from -1 to 1."""
        return silhouettes(self.members, NEIGHBOURHOOD_KEYS, self.counts)

    def fitting_names(self) -> DataFrame:
        """Return each cluster's matched profile name and cosine similarity (`fit`, from -1 to 1)."""
        sizes = self.counts
        rows = [
            (cluster_id, name, int(sizes[cluster_id]), similarity)
            for cluster_id, (name, similarity) in enumerate(match_profiles(self.means))
        ]
        schema = "cluster int, name string, members bigint, fit double"
        return create_local_dataframe(self._spark, rows, schema)

    def plot_points(self) -> DataFrame:
        """Return each point's plot coordinates, cluster id, cluster name and label flag."""
        is_labelled = F.col("avg_votes") > vote_threshold(self.space.rows)
        coordinates = self.space.plot_coordinates()
        return self.members.select(
            *NEIGHBOURHOOD_KEYS,
            *coordinates,
            "cluster",
            _cluster_name_column(self.names),
            is_labelled.alias("labelled"),
        )

    def model_tables(self) -> dict[str, DataFrame]:
        """Return the scaler and centroid tables that `SavedClusters` loads."""
        scaler = self.space.moments.scaler()
        scaler_params = create_local_dataframe(
            self._spark,
            list(zip(scaler.features, scaler.means, scaler.deviations, strict=True)),
            "feature string, mean double, deviation double",
        )
        centroids = create_local_dataframe(
            self._spark,
            [
                (cluster_id, *centroid)
                for cluster_id, centroid in enumerate(self.means.tolist())
            ],
            ", ".join(["cluster int", *(f"z_{name} double" for name in FEATURES)]),
        )
        return {_SCALING_TABLE: scaler_params, _MEANS_TABLE: centroids}

    @property
    def _spark(self) -> SparkSession:
        return self.space.rows.sparkSession


@dataclass(frozen=True)
class SavedClusters:
    """A saved model that assigns new neighbourhoods to clusters without refitting."""

    scaler: Scaler
    means: np.ndarray

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether all model tables are committed in `folder`."""
        tables = (_SCALING_TABLE, _MEANS_TABLE)
        return all(is_committed(spark, table_path(folder, name)) for name in tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SavedClusters":
        """Load the model, collecting one row per feature and one per cluster."""
        scaler_params = sorted(read_table(spark, folder, _SCALING_TABLE).collect())
        scaler = Scaler(*zip(*scaler_params, strict=True))
        centroids = sorted(read_table(spark, folder, _MEANS_TABLE).collect())
        return cls(
            scaler,
            np.array([[row[f"z_{f}"] for f in scaler.features] for row in centroids]),
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Assign neighbourhoods with complete features to the nearest centroid, using the saved scaler."""
        points = drop_incomplete_features(features).withColumn(
            "vector", self.scaler.vector()
        )
        assignments = with_cluster(points, self.means, self.means)
        return assignments.select(
            *NEIGHBOURHOOD_KEYS, "total_restaurants", "cluster", "distance"
        )


def match_profiles(centroids: np.ndarray) -> list[tuple[str | None, float | None]]:
    """Match each scaled centroid to a distinct profile, returning its name and similarity.

    The matching maximizes the total cosine similarity between centroids and profiles. If there
    are more clusters than profiles, unmatched clusters get `(None, None)`.
    """
    if not len(centroids):
        return []
    profile_vectors = np.array(
        [[profile.get(f, 0) for f in FEATURES] for profile in PROFILES.values()]
    )
    norm_products = np.outer(
        np.linalg.norm(centroids, axis=1), np.linalg.norm(profile_vectors, axis=1)
    )
    similarities = centroids @ profile_vectors.T / np.maximum(norm_products, 1e-9)
    if len(centroids) <= len(profile_vectors):
        matches = dict(enumerate(_find_best_assignment(similarities)))
    else:
        matches = {
            cluster_id: profile_id
            for profile_id, cluster_id in enumerate(
                _find_best_assignment(similarities.T)
            )
        }
    return [
        (
            (DISPLAY_NAMES[matches[c]], float(similarities[c, matches[c]]))
            if c in matches
            else (None, None)
        )
        for c in range(len(centroids))
    ]


def _find_best_assignment(scores: np.ndarray) -> tuple[int, ...]:
    """Assign each row a distinct column to maximize the total score. Brute force, so only for a few rows."""
    rows = range(len(scores))
    top_columns = np.argsort(-scores, axis=1, kind="stable")[:, : len(rows)]
    candidates = (
        candidate
        for candidate in product(*top_columns)
        if len(set(candidate)) == len(rows)
    )
    return max(candidates, key=lambda candidate: scores[rows, candidate].sum())


def _cluster_name_column(names: Sequence[str | None]) -> Column:
    return F.get(F.lit(list(names)).cast("array<string>"), "cluster").alias("name")
