"""Jobs that publish, rebuild or export the places layer of a data directory.

Each job writes to the store at ``output``, which defaults to a new store in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from geomerge.files import Folder
from geomerge.functions.sql import literal, to_aliased_columns, quoted
from geomerge.hits import PLACE_RADIUS, aggregate_by_place, filter_valid_hits
from geomerge.jobs.loads import get_features_with_lineage, load_records, load_uploads
from geomerge.operators.chunks import DEFAULT_CHUNK_SIZE
from geomerge.operators.nearest import FeatureIndex
from geomerge.operators.placement import Matching
from geomerge.operators.records import validate_and_cast_records
from geomerge.operators.rules import Operation, Rule
from geomerge.operators.spacing import thin_points
from geomerge.plans.checkpoints import materialize, observe_metrics
from geomerge.sinks.delivery import EditTarget, FolderTarget, deliver
from geomerge.sinks.layers import (
    AREA_SIZE,
    LAYER,
    UNLOCATED_AREA,
    area_label,
    publish_layer,
    read_layer,
    overwrite_layer,
)
from geomerge.sinks.store import PARTITION, TableStore, Write
from geomerge.sources.layers import Layer, open_places
from geomerge.sources.tables import read_table

_SUM_COLUMNS = ("hit", "score")
_MIN_AREA_LIMIT = 500


def write_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the places as a new version partitioned by area, and return summary statistics for each stored area."""
    layer = read_layer(
        publish_layer(
            TableStore.at(spark, output), open_places(spark, data_dir), AREA_SIZE
        )
    )
    aggregates = to_aliased_columns(
        features="count(*)",
        hits="coalesce(sum(hit), 0)",
        named="count(name)",
        min_oid="min(oid)",
        max_oid="max(oid)",
    )
    return layer.features.groupBy(
        *to_aliased_columns(area=area_label(layer, layer.division))
    ).agg(*aggregates)


def maintain_layer_areas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    area_limit: int | None = None,
) -> DataFrame:
    """Apply a bulk append and a small update to size-limited area partitions, and flag the rows the update rewrote.

    The last error-free upload in the hit log is applied as the update, after all other uploads are appended.

    :param area_limit: maximum features per area. Defaults to a tenth of the place count, with a minimum of 500.
    """
    places = open_places(spark, data_dir)
    records_df = read_table(spark, data_dir, "hit_records")
    if area_limit is None:
        area_limit = max(_MIN_AREA_LIMIT, places.features.count() // 10)
    validated_df = validate_and_cast_records(
        records_df, places.fields, places.srid, keep=["upload_id"]
    )
    error_counts_df = validated_df.groupBy("upload_id").agg(
        *to_aliased_columns(errors="count(error)")
    )
    is_last_valid_upload = records_df.upload_id.eqNullSafe(
        observe_metrics(error_counts_df, last="max(if(errors = 0, upload_id, NULL))")[
            "last"
        ]
    )

    store = TableStore.at(spark, output)
    version = publish_layer(store, places, area_limit=area_limit)
    version = load_uploads(
        read_layer(version),
        records_df.where(~is_last_valid_upload),
        Rule(Operation.ADD),
    ).publish(store)
    increment_rule = Rule(Operation.EDIT, "+hit;+score")
    version = load_records(
        read_layer(version),
        records_df.where(is_last_valid_upload),
        increment_rule,
        Matching(PLACE_RADIUS),
    ).publish(store)
    return get_features_with_lineage(
        version,
        "bigint(hit) AS hit",
        "score",
        f"nullif(regexp_extract(input_file_name(), '/{PARTITION}=([^/]+)/', 1), '{UNLOCATED_AREA}') AS area",
        f"contains(input_file_name(), {literal(version.tables[LAYER][-1].folder)}) AS rewritten",
    ).drop("record_no", "oid")


def consolidate_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: float = PLACE_RADIUS,
) -> DataFrame:
    """Deduplicate places within ``radius`` in oid order, summing their hits and scores into the surviving places.

    Publishes the deduplicated layer and the ``survivors`` table, which maps each original oid to its survivor's oid.
    """
    places = open_places(spark, data_dir)
    points_df = places.points()
    # Among features with identical coordinates, only the lowest oid can survive.
    distinct_points_df = points_df.groupBy("x", "y").agg(
        *to_aliased_columns(oid="min(oid)")
    )
    thinned_df = thin_points(
        distinct_points_df, ["oid"], radius, places.metric
    ).df.selectExpr("*", "oid AS born")
    matches_df = (
        FeatureIndex(thinned_df, radius, places.metric)
        .matches(points_df, as_of="oid")
        .selectExpr("oid", "match")
    )
    assignments_df = materialize(
        places.features.join(matches_df, "oid", "left").selectExpr(
            "oid", "coalesce(match.oid, oid) AS survivor_oid", *_SUM_COLUMNS
        )
    )
    totals_df = assignments_df.groupBy(*to_aliased_columns(oid="survivor_oid")).agg(
        *to_aliased_columns(**{name: f"sum({name})" for name in _SUM_COLUMNS})
    )
    features_df = (
        places.features.drop(*_SUM_COLUMNS)
        .join(totals_df, "oid")
        .selectExpr(*map(quoted, places.features.columns))
    )

    oid_map_df = assignments_df.drop(*_SUM_COLUMNS)
    change = overwrite_layer(Layer(features_df, places.srid)).adding(
        survivors=Write(oid_map_df, replace_all=True)
    )
    version = TableStore.at(spark, output).update(lambda _: change)
    return oid_map_df.join(
        version.read(LAYER).selectExpr("oid", *_SUM_COLUMNS), "oid", "left"
    )


def deliver_edits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: EditTarget | None = None,
    call_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Send the updated hit count of every place matched by the hit log to ``target``, and return each edit's result.

    ``target`` defaults to a folder named ``target`` under the output path.
    """
    store = TableStore.at(spark, output)
    places = open_places(spark, data_dir)
    if target is None:
        target = FolderTarget(Folder(spark, f"{store.path}/target").create())
    hits_df = filter_valid_hits(read_table(spark, data_dir, "hit_records"))
    edits_df = (
        aggregate_by_place(
            hits_df, FeatureIndex.of(places, PLACE_RADIUS), [], added="hit"
        )
        .join(places.features, "oid")
        .selectExpr("oid", "coalesce(hit, 0) + added AS hit")
    )
    return deliver(edits_df, target, store, call_size)
