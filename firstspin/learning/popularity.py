"""Impute popularity for artists whose lookup failed, so their releases need not rank last."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit, when

from firstspin.graph.network import Network
from firstspin.learning.holdout import TRAIN, artist_split
from firstspin.learning.regression import fit_ridge
from firstspin.operators.joins import skew_join
from firstspin.runtime.staging import Staged, stage
from firstspin.schemas import Tables

_POPULARITY_MIDPOINT = 50.0

# Pseudo-counts that shrink small-sample averages toward zero.
_GENRE_SMOOTHING = 10
_NEIGHBOUR_SMOOTHING = 0.3

_FEATURES = [
    "log1p(tracks)",
    "log1p(albums)",
    "log1p(degree)",
    "log1p(genres)",
    "genre_excess",
    f"circle_excess / (circle_weight + {_NEIGHBOUR_SMOOTHING})",
    f"circle_tracks / (circle_weight + {_NEIGHBOUR_SMOOTHING})",
    f"circle_weight / (circle_weight + {_NEIGHBOUR_SMOOTHING})",
]


def predict_popularity(tables: Tables, network: Network) -> DataFrame:
    """Return each artist's ``split``, stored ``popularity`` and ``predicted`` popularity (0-100).

    Fits a ridge regression on release activity and on genre and collaborator popularity. To avoid
    target leakage, features use only training artists' popularity, and never the artist's own.
    """
    is_train = col("split") == TRAIN
    staged = Staged(
        _activity_features(tables, network), mean=avg(when(is_train, col("popularity")))
    )
    mean = (
        _POPULARITY_MIDPOINT
        if staged.metrics["mean"] is None
        else staged.metrics["mean"]
    )
    artists = staged.frame.withColumn(
        "excess", when(is_train, col("popularity") - mean)
    )

    genres = _genre_effects(artists, tables["artist_genre"])
    collaborators = _collaborator_effects(artists, network)
    enriched = artists.join(genres, "artist_id", "left").join(
        collaborators, "artist_id", "left"
    )
    features = stage(enriched.fillna(0, [*genres.columns, *collaborators.columns]))

    estimate = mean + fit_ridge(features.filter(is_train), _FEATURES, "excess")
    predicted = F.round(least(greatest(estimate, lit(0)), lit(100)), 3)
    return features.select(
        "artist_id", "split", "popularity", predicted.alias("predicted")
    )


def _activity_features(tables: Tables, network: Network) -> DataFrame:
    def count_credits(table: str, output_col: str) -> DataFrame:
        return tables[table].groupBy("artist_id").agg(count("*").alias(output_col))

    split = artist_split(col("popularity").isNotNull())
    return (
        tables["artists"]
        .select("artist_id", "popularity", split.alias("split"))
        .join(count_credits("track_artist", "tracks"), "artist_id", "left")
        .join(count_credits("album_artist", "albums"), "artist_id", "left")
        .join(
            network.degrees().withColumnRenamed("neighbours", "degree"),
            "artist_id",
            "left",
        )
        .fillna(0, ["tracks", "albums", "degree"])
    )


def _genre_effects(artists: DataFrame, artist_genre: DataFrame) -> DataFrame:
    """Average a smoothed leave-one-out target encoding of ``excess`` over each artist's genres."""
    members = artist_genre.join(artists.select("artist_id", "excess"), "artist_id")
    genre_stats = members.groupBy("genre").agg(
        F.sum("excess").alias("total"), count("excess").alias("rated")
    )
    loo_mean = f"(total - coalesce(excess, 0)) / (rated - nvl2(excess, 1, 0) + {_GENRE_SMOOTHING})"
    return (
        skew_join(members, genre_stats, "genre")
        .groupBy("artist_id")
        .agg(count("*").alias("genres"), avg(expr(loo_mean)).alias("genre_excess"))
    )


def _collaborator_effects(artists: DataFrame, network: Network) -> DataFrame:
    """Sum features over collaborators in the training set, down-weighting high-degree artists."""
    weighted_features = artists.filter("excess IS NOT NULL AND degree > 0").selectExpr(
        "artist_id",
        "1 / sqrt(degree) AS circle_weight",
        "excess / sqrt(degree) AS circle_excess",
        "log1p(tracks) / sqrt(degree) AS circle_tracks",
    )
    return network.sum_over_neighbours(weighted_features).drop("neighbours")
