"""Dry runs and approximate statistics for profiling the hit log's feeds before loading."""

import math

from pyspark.sql import DataFrame, SparkSession

from geomerge.functions.geometry import WGS84
from geomerge.functions.sql import literal_array, to_aliased_columns
from geomerge.hits import (
    HIT_FIELDS,
    build_place_index,
    filter_with_position,
    filter_valid_hits,
)
from geomerge.operators.records import POINT_ERRORS, validate_and_cast_records
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.joins import lookup
from geomerge.plans.windows import top_n_per_key
from geomerge.sources.tables import read_table

SAMPLE_SIZE = 4000
HEAVY_HITTER_FRACTION = 0.002
QUANTILES = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}

_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 14


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, matched, unmatched and late-arriving records of each feed."""
    late_expr = "received_at > logged_at + INTERVAL 1 HOUR AS late"
    validated_df = validate_and_cast_records(
        _read_hit_log(spark, data_dir),
        HIT_FIELDS,
        WGS84,
        keep=["feed_id", "upload_id", late_expr],
    )
    no_position = f"array_contains({literal_array(POINT_ERRORS)}, error)"
    record_conditions = {
        "records": "true",
        "no_position": no_position,
        "bad_value": f"NOT {no_position}",
        "matched": "error IS NULL AND match IS NOT NULL",
        "unmatched": "error IS NULL AND match IS NULL",
        "late": "late",
    }
    feed_aggs = {
        **{name: f"sum({name})" for name in record_conditions},
        "uploads": "count(*)",
        "bad_uploads": "count_if(no_position + bad_value > 0)",
    }
    return (
        build_place_index(spark, data_dir)
        .nearest(materialize(validated_df.drop("z", "fields")))
        .groupBy("feed_id", "upload_id")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in record_conditions.items()
                }
            )
        )
        .groupBy("feed_id")
        .agg(*to_aliased_columns(**feed_aggs))
        .join(read_table(spark, data_dir, "feeds"), "feed_id", "full")
        .selectExpr(
            "feed_id",
            "feed_name",
            *(f"coalesce({name}, 0) AS {name}" for name in feed_aggs),
        )
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct positions per feed with a HyperLogLog sketch (0.8% standard error)."""
    distinct_count_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(x, y), {_SKETCH_BITS}))"
    )
    return (
        filter_with_position(_read_hit_log(spark, data_dir), "feed_id")
        .groupBy("feed_id")
        .agg(*to_aliased_columns(records="count(*)", locations=distinct_count_expr))
    )


def approx_match_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the distance between records and their matched places, per feed."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    return (
        build_place_index(spark, data_dir)
        .nearest(filter_with_position(_read_hit_log(spark, data_dir), "feed_id"))
        .where("match IS NOT NULL")
        .groupBy("feed_id")
        .agg(
            *to_aliased_columns(
                records="count(*)",
                found=f"percentile_approx(match.distance, array({probabilities}), {_QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "feed_id",
            "records",
            *(f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def heavy_locations(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find heavy hitters: positions with at least ``share`` of all positioned records, e.g. a geolocation fallback."""
    position_counts_df = (
        filter_with_position(_read_hit_log(spark, data_dir))
        .groupBy("y", "x")
        .count()
        .toDF("latitude", "longitude", "records")
    )
    counts = materialize_with_stats(
        position_counts_df, total="coalesce(sum(records), 0)"
    )
    return counts.df.where(f"records >= {share}BD * {counts.figures['total']}")


def sampled_dry_run(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Estimate each feed's match rate from a deterministic random sample of ``size`` valid records."""
    sample_df = sample_per_key(
        materialize(
            filter_valid_hits(_read_hit_log(spark, data_dir), "feed_id", "seq").drop(
                "hit"
            )
        ),
        "feed_id",
        size,
    )
    return (
        build_place_index(spark, data_dir)
        .matches(sample_df, how="left")
        .groupBy("feed_id", *to_aliased_columns(records="population"))
        .agg(
            *to_aliased_columns(
                sampled="count(*)", matched_share="count(match) / count(*)"
            )
        )
    )


def sample_per_key(records: DataFrame, key: str, size: int) -> DataFrame:
    """Sample the ``size`` rows per key with the lowest ``seq`` hash, adding the key's row count as ``population``.

    Rows are prefiltered by a hash threshold so that only likely candidates are sorted. The threshold has a margin
    of ten standard deviations, so the probability that it leaves fewer than ``size`` rows is below 1e-20.
    """
    uniform_hash = f"shiftrightunsigned(xxhash64(seq), 11) / {2**53}D"
    oversample_size = size + 10 * math.sqrt(size) + 100
    populations_df = records.groupBy(key).agg(
        *to_aliased_columns(population="count(*)")
    )
    candidates_df = lookup(records, populations_df, [key], "inner").where(
        f"{uniform_hash} < {oversample_size}D / population"
    )
    return top_n_per_key(candidates_df, [key], [uniform_hash, "seq"], size).drop("rank")


def _read_hit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hit_records")
