"""Learn a match radius for each feed, using record names as weak labels.

The log is unlabelled, so labels are derived from names. A position with the same name as a nearby place is
treated as a noisy observation of a *known* place; any other named position is *new*. The best radius is the
threshold on distance to the nearest place that puts the most known positions inside and new ones outside.

"Nearby" means within the largest candidate radius. A feed whose learned radius equals that maximum is
flagged as ``at_horizon`` and should be retrained with larger candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.sql import to_aliased_columns
from geomerge.hits import filter_with_position
from geomerge.operators.nearest import FeatureIndex
from geomerge.operators.placement import DEFAULT_RADIUS
from geomerge.operators.radius_join import filter_by_neighbour
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.concurrency import run_concurrently
from geomerge.plans.joins import lookup
from geomerge.sources.layers import Layer, open_places
from geomerge.sources.tables import read_table

CANDIDATE_RADII = (
    1,
    2,
    5,
    10,
    15,
    25,
    40,
    60,
    100,
    150,
    250,
    400,
    600,
    800,
    1000,
    1250,
    1500,
    2000,
    2500,
)

_POOLED_WEIGHT = 50
_NUM_FOLDS = 5
_NORMALIZED_NAME = "lower(trim(name)) AS name"


def learn_match_radius(
    spark: SparkSession, data_dir: str, radii: Sequence[int] = CANDIDATE_RADII
) -> DataFrame:
    """Learn a match radius for each feed in the hit log, and report its accuracy on a holdout set."""
    return learn_radii(
        read_table(spark, data_dir, "hit_records"), open_places(spark, data_dir), radii
    )


def learn_radii(
    records: DataFrame, places: Layer, radii: Sequence[int] = CANDIDATE_RADII
) -> DataFrame:
    """Select the best candidate radius for each feed that has at least one named position.

    Each feed's score is smoothed with the pooled accuracy of all feeds, weighted as ``_POOLED_WEIGHT``
    positions, so a feed with little data falls back to the best global radius.

    :param radii: candidate radii in metres. The default radius is always included.
    :return: one row per feed, with ``feed_id``, ``radius_m``, the counts of named ``positions`` and of those
        that are ``known`` or ``held_out`` (a 20% split), the holdout ``accuracy`` of the learned radius and
        ``default_accuracy`` of the default one, and whether the radius is the largest candidate (``at_horizon``).
    """
    radii = sorted({DEFAULT_RADIUS, *radii})
    scores = materialize(
        _count_labeled_positions(records, places, radii)
        .selectExpr("*", f"explode(array({', '.join(map(str, radii))})) AS radius_m")
        .selectExpr(
            "*",
            "if(known = coalesce(least_radius <= radius_m, false), positions, 0) AS correct",
        )
        .groupBy("feed_id", "radius_m")
        .agg(
            *to_aliased_columns(
                positions="sum(positions)",
                known="sum(if(known, positions, 0))",
                held_out="sum(if(is_held_out, positions, 0))",
                fitted="sum(if(is_held_out, 0, correct))",
                confirmed="sum(if(is_held_out, correct, 0))",
            )
        )
    )
    pooled_accuracy = scores.groupBy("radius_m").agg(
        *to_aliased_columns(pooled="try_divide(sum(fitted), sum(positions - held_out))")
    )
    rank_key = f"struct(fitted + {_POOLED_WEIGHT} * coalesce(pooled, 0), -abs(radius_m - {DEFAULT_RADIUS}), radius_m)"
    return (
        scores.join(pooled_accuracy, "radius_m")
        .groupBy("feed_id")
        .agg(
            *to_aliased_columns(
                radius_m=f"max_by(radius_m, {rank_key})",
                **{name: f"max({name})" for name in ("positions", "known", "held_out")},
                accuracy=f"try_divide(max_by(confirmed, {rank_key}), max(held_out))",
                default_accuracy=f"try_divide(max(if(radius_m = {DEFAULT_RADIUS}, confirmed, 0)), max(held_out))",
            )
        )
        .selectExpr("*", f"radius_m = {radii[-1]} AS at_horizon")
    )


def _count_labeled_positions(
    records: DataFrame, places: Layer, radii: Sequence[int]
) -> DataFrame:
    """Count named positions by feed, label, train/holdout split and smallest matching candidate radius."""
    max_radius = radii[-1]
    named_positions, named_places, index = run_concurrently(
        records.sparkSession,
        [
            lambda: materialize(
                filter_with_position(
                    records.where("trim(name) <> ''"), "feed_id", _NORMALIZED_NAME
                ).distinct()
            ),
            lambda: materialize_with_stats(
                places.points(_NORMALIZED_NAME).drop("oid").distinct()
            ),
            lambda: FeatureIndex.of(places, max_radius),
        ],
    )
    nearest = index.matches(named_positions.selectExpr("x", "y").distinct())
    known, new = (
        filter_by_neighbour(
            named_positions, named_places, max_radius, places.metric, ["name"], how
        )
        for how in ("left_semi", "left_anti")
    )
    when_clauses = " ".join(
        f"WHEN match.distance <= {radius} THEN {radius}" for radius in radii
    )
    labelled = known.selectExpr("*", "true AS known").union(
        new.selectExpr("*", "false")
    )
    return (
        lookup(labelled, nearest, ["x", "y"])
        .groupBy(
            "feed_id",
            "known",
            *to_aliased_columns(
                least_radius=f"CASE {when_clauses} END",
                is_held_out=f"pmod(xxhash64(x, y), {_NUM_FOLDS}) = 0",
            ),
        )
        .agg(*to_aliased_columns(positions="count(*)"))
    )
