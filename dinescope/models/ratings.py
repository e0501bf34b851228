"""Regression analysis of rating drivers and rating prediction for unrated listings."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinescope.analytics.totals import mean_rating, totals
from dinescope.functions.parsing import MAX_RATING, is_valid_rating
from dinescope.operators.joins import lookup_join
from dinescope.operators.moments import LinearFit, Moments
from dinescope.schema import CUISINE, LOCATION, RESTAURANT, RESTAURANT_TYPE
from dinescope.sources.scratch import materialize
from dinescope.sources.tables import create_local_dataframe
from dinescope.warehouse.star import Star

# Listing-level features. Votes and cost are log-transformed because they have long tails.
LISTING_TERMS = {
    "online_order": "IF(online_order_flag, 1D, 0D)",
    "book_table": "IF(book_table_flag, 1D, 0D)",
    "log_votes": "log1p(greatest(votes, 0))",
    "log_cost": "log1p(greatest(avg_cost_for_two, 0))",
}
_MISSING_INDICATOR_TERMS = {
    "votes_unknown": "IF(votes >= 0, 0D, 1D)",
    "cost_unknown": "IF(avg_cost_for_two >= 0, 0D, 1D)",
}

# Labelled listings whose id is divisible by this value are held out for evaluation.
HOLDOUT_MODULUS = 5


def measured_listings(star: Star) -> DataFrame:
    """Return `id`, `rating` and the model terms for facts with a valid rating, votes and cost."""
    rated_facts = star.facts.filter(is_valid_rating(F.col("rating")))
    return rated_facts.filter("votes >= 0 AND avg_cost_for_two >= 0").selectExpr(
        "id",
        "CAST(rating AS double) AS rating",
        *(f"{sql} AS {name}" for name, sql in LISTING_TERMS.items()),
    )


def fit_rating_drivers(star: Star) -> DataFrame:
    """Regress rating on the listing terms by OLS. Coefficients are null if terms are collinear."""
    moments = Moments.of(measured_listings(star), [*LISTING_TERMS, "rating"])
    fit = moments.regress_last()
    r_squared = fit.r_squared if fit.unique else None
    coefficient_rows = [
        (term, coefficient if fit.unique else None, moments.count, r_squared)
        for term, coefficient in {"intercept": fit.intercept, **fit.slopes}.items()
    ]
    schema = "term string, coefficient double, listings bigint, r_squared double"
    return create_local_dataframe(star.facts.sparkSession, coefficient_rows, schema)


@dataclass(frozen=True)
class RatingModel:
    """A linear model on listing-level features, plus an additive effect per dimension member.

    Effects are DataFrames rather than driver-side dictionaries because every restaurant has one.
    """

    linear: LinearFit
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, facts: DataFrame) -> "RatingModel":
        """Train on rated facts, fitting each stage to the residuals of the previous stages.

        Restaurant effects are fitted last so that training never joins the facts to that large
        table. With no training data, the model predicts the midpoint of the rating scale.
        """
        mean_row = (
            totals(facts)
            .select(mean_rating(F.col("rating_tenths"), F.col("listings")))
            .first()
        )
        baseline = MAX_RATING / 2 if mean_row[0] is None else mean_row[0]
        model = cls(LinearFit(baseline, {}, None, True), {})
        for dimension in (LOCATION, CUISINE, RESTAURANT_TYPE):
            model = model._with_effect(facts, dimension.key)
        terms = [*LISTING_TERMS, *_MISSING_INDICATOR_TERMS, "residual"]
        linear = Moments.of(model._residuals(facts), terms).regress_last()
        model = replace(
            model, linear=replace(linear, intercept=baseline + linear.intercept)
        )
        return model._with_effect(facts, RESTAURANT.key)

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add `predicted_rating`. Null or unseen keys contribute an effect of zero."""
        clamped = F.least(F.greatest("estimate", F.lit(0.0)), F.lit(float(MAX_RATING)))
        # Round off floating-point noise, which depends on Spark's summation order.
        prediction = (F.rint(clamped * 10_000) / 10_000).alias("predicted_rating")
        return self._estimates(facts).select(*facts.columns, prediction)

    def _with_effect(self, facts: DataFrame, key: str) -> "RatingModel":
        effect = _compute_shrunken_means(self._residuals(facts), key)
        return (
            self
            if effect is None
            else replace(self, effects=self.effects | {key: effect})
        )

    def _residuals(self, facts: DataFrame) -> DataFrame:
        return self._estimates(facts).withColumn(
            "residual", F.expr("double(rating) - estimate")
        )

    def _estimates(self, facts: DataFrame) -> DataFrame:
        terms = {
            name: F.expr(sql)
            for name, sql in (LISTING_TERMS | _MISSING_INDICATOR_TERMS).items()
        }
        joined, estimate = facts, self.linear.prediction()
        for key, effect in self.effects.items():
            joined = lookup_join(
                joined, effect.toDF(key, f"{key}_effect"), key, "left", facts
            )
            estimate += F.zeroifnull(f"{key}_effect")
        return joined.withColumns(terms).withColumn("estimate", estimate)


def predict_ratings(star: Star) -> DataFrame:
    """Predict a rating for every fact and tag its `role`: train, test or unlabelled."""
    split = F.when(F.col("id") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    role = F.when(is_valid_rating(F.col("rating")), split).otherwise("unlabelled")
    facts = star.facts.withColumn("role", role)
    predictions = RatingModel.fit(facts.filter("role = 'train'")).predict(facts)
    return predictions.select(
        "id", "role", F.col("rating").cast("double"), "predicted_rating"
    )


def compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout set's listing count, RMSE and MAE."""
    return predictions.filter("role = 'test'").selectExpr(
        "count(*) AS test_listings",
        "sqrt(avg(pow(predicted_rating - rating, 2))) AS rmse",
        "avg(abs(predicted_rating - rating)) AS mae",
    )


def _compute_shrunken_means(residuals: DataFrame, key: str) -> DataFrame | None:
    """Return the mean residual per key value, shrunk towards 0.

    The shrinkage factor comes from a one-way ANOVA, so groups with fewer listings shrink more.
    Return None if the key explains no variance beyond noise.
    """
    group_stats = materialize(
        residuals.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.count("*").cast("double").alias("n"),
            F.avg("residual").alias("mean"),
            F.var_pop("residual").alias("variance"),
        )
    )
    within_var, between_var = (
        group_stats.selectExpr(
            "try_divide(sum(n * variance), sum(n - 1)) AS noise",
            "sum(n * mean * mean) AS spread",
            "count(*) AS members",
            "sum(n) AS listings",
        )
        .selectExpr("noise", "(spread - members * noise) / listings AS signal")
        .first()
    )
    if between_var is None or between_var <= 0:
        return None
    return group_stats.select(
        key, F.col("mean") * F.col("n") / (F.col("n") + within_var / between_var)
    )
