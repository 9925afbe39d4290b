"""Read a layer stored outside Spark in parallel on the executors.

The layer is exposed as a Python data source with one partition per oid range, which can push down bounds on ``oid``,
``geom.x`` and ``geom.y``. Loads avoid a full scan by requesting only the bounding boxes around their records.
"""

import base64
import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, groupby, pairwise
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from geomerge.functions.boxes import BBOX_AGGREGATES, Box, in_any_box
from geomerge.functions.geometry import EARTH_RADIUS, WGS84
from geomerge.functions.metrics import FLOAT_MARGIN, DistanceMetric
from geomerge.functions.sql import Sql, double, to_aliased_columns
from geomerge.plans.checkpoints import materialize, materialize_with_stats
from geomerge.plans.partitions import get_shuffle_partitions, max_concurrent_tasks
from geomerge.sinks.delivery import EditTarget
from geomerge.sources.layers import GEOM, Layer

# Pickle this module's code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOXES_PER_REQUEST = 1000

_RADII_PER_CELL = 8
_CELLS_PER_TASK = 100
_REQUEST_FILL_FACTOR = 0.8
"""Fraction of a request's box limit given to each task, since ranges are uneven and some cells yield several boxes."""

_PUSHDOWN_COLUMNS = (("oid",), ("geom", "x"), ("geom", "y"))


@dataclass(frozen=True)
class Description:
    """Metadata reported by a remote layer. ``oids`` is a range that covers every oid in use.

    :param boxes_per_request: the maximum number of bounding boxes per ``fetch`` call.
    """

    schema: pa.Schema
    oids: range
    srid: int | None = WGS84
    editable: bool = True
    geometry_type: str = "POINT"
    boxes_per_request: int = BOXES_PER_REQUEST


class RemoteLayer(EditTarget, Protocol):
    """An edit target whose features can be queried. A failed read must raise, never return partial results."""

    def describe(self) -> Description:
        """Return the layer's current schema, oid range and other metadata."""

    def fetch(
        self, oids: range, boxes: Sequence[Box] | None
    ) -> Iterable[pa.RecordBatch]:
        """Fetch the features in an oid range without duplicates, restricted to ``boxes`` unless it is None."""


@dataclass(frozen=True, eq=False, kw_only=True)
class TargetLayer(Layer):
    """A layer backed by a remote target, with feature oids in the range ``oids``."""

    target: RemoteLayer
    oids: range
    partitions: int
    boxes_per_request: int = BOXES_PER_REQUEST

    def last_oid(self) -> int:
        return self.oids.stop - 1 if self.oids else 0

    def where(self, condition: Sql) -> DataFrame:
        """Fetch the features that match a condition, pushing its bounds down to the target.

        Spark retains filters pushed into a Python data source for every later use of the same DataFrame, so only
        single-use DataFrames accept pushdown and ``features`` does not. This enables filter pushdown on the session.
        """
        spark = self.features.sparkSession
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        reader = _FilterPushdownReader(
            self.target, self.oids, self.partitions, to_arrow_schema(self.schema)
        )
        return materialize(_table(spark, reader, self.schema).where(condition))

    def touching(self, boxes: Iterable[Box]) -> Layer:
        features_per_box = (self.where(in_any_box([box], GEOM)) for box in boxes)
        return replace(
            self,
            features=reduce(
                DataFrame.union, features_per_box, self.features.limit(0)
            ).dropDuplicates(["oid"]),
        )

    def around(self, points: DataFrame, radius: float, metric: DistanceMetric) -> Layer:
        """Fetch and materialize the features near ``points``, using one bounding box per grid cell.

        Each request may make the target scan all its oids, so neighbouring cells are batched into as few requests as
        possible. If that would leave task slots idle, the same boxes are requested in parallel for separate oid ranges.
        """
        if metric != self.metric:
            return replace(self, features=materialize(self.features))
        cell_size = _RADII_PER_CELL * (radius + FLOAT_MARGIN)
        cell_size = double(
            math.degrees(cell_size / EARTH_RADIUS) if self.srid == WGS84 else cell_size
        )
        cell_keys = {f"cell_{axis}": f"rint({axis} / {cell_size})" for axis in "xy"}
        cells = materialize_with_stats(
            points.where("x IS NOT NULL")
            .groupBy(*to_aliased_columns(**cell_keys))
            .agg(*to_aliased_columns(**BBOX_AGGREGATES))
        )
        target = self.target
        srid = self.srid
        schema = to_arrow_schema(self.schema)
        max_boxes = self.boxes_per_request
        num_cell_groups = max(
            1, math.ceil(cells.rows / (_REQUEST_FILL_FACTOR * max_boxes))
        )
        num_tasks = min(
            max_concurrent_tasks(points), math.ceil(cells.rows / _CELLS_PER_TASK)
        )
        oid_ranges = _split_range(self.oids, max(1, num_tasks // num_cell_groups)) or [
            self.oids
        ]

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for range_index, range_rows in groupby(rows, lambda row: row[0]):
                for boxes in batched(
                    (
                        box
                        for row in range_rows
                        for box in Box(*row[1:]).widened(radius, srid)
                    ),
                    max_boxes,
                ):
                    yield from _cast_to_schema(
                        target.fetch(oid_ranges[range_index], boxes), schema
                    )

        queries = cells.df.selectExpr(
            "*", f"explode(sequence(0, {len(oid_ranges) - 1})) AS part"
        )
        sort_keys = ["part", *cell_keys]
        sorted_queries = queries.repartitionByRange(
            num_cell_groups * len(oid_ranges), *sort_keys
        ).sortWithinPartitions(sort_keys)
        sorted_queries = sorted_queries.select("part", *BBOX_AGGREGATES)
        return replace(
            self,
            features=materialize(
                sorted_queries.mapInArrow(fetch_partition, self.schema).dropDuplicates(
                    ["oid"]
                )
            ),
        )


def open_target(
    spark: SparkSession, target: RemoteLayer, partitions: int | None = None
) -> TargetLayer:
    """Open a remote layer and discover its schema. Features are fetched lazily.

    :param partitions: the number of oid ranges to split a scan into. Defaults to the number of shuffle partitions.
    :raises ValueError: if the target is not a point layer.
    """
    metadata = target.describe()
    if metadata.geometry_type != "POINT":
        raise ValueError(
            f"the target must be a layer of points, not of {metadata.geometry_type}"
        )
    schema = from_arrow_schema(metadata.schema).toNullable()
    partitions = partitions or get_shuffle_partitions(spark.range(0))
    features = _table(
        spark,
        _LayerReader(target, metadata.oids, partitions, to_arrow_schema(schema)),
        schema,
    )
    read_options = {
        "partitions": partitions,
        "boxes_per_request": metadata.boxes_per_request,
    }
    return TargetLayer(
        features, metadata.srid, target=target, oids=metadata.oids, **read_options
    )


def _split_range(oids: range, count: int) -> list[range]:
    """Split a range evenly into at most ``count`` non-empty subranges."""
    boundaries = sorted(
        {
            oids.start + max(0, oids.stop - oids.start) * i // count
            for i in range(count + 1)
        }
    )
    return [range(*pair) for pair in pairwise(boundaries)]


def _table(
    spark: SparkSession, reader: ds.DataSourceReader, schema: StructType
) -> DataFrame:
    spark.dataSource.register(_LayerDataSource)
    serialized_reader = base64.b64encode(cloudpickle.dumps(reader)).decode()
    return (
        spark.read.format(_LayerDataSource.name())
        .schema(schema)
        .load(reader=serialized_reader)
    )


class _LayerDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "geomerge_remote_layer"

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return pickle.loads(base64.b64decode(self.options["reader"]))


class _LayerReader(ds.DataSourceReader):
    def __init__(
        self, target: "RemoteLayer", oids: range, count: int, schema: pa.Schema
    ):
        self._target = target
        self._count = count
        self._schema = schema
        self._low = dict(zip(_PUSHDOWN_COLUMNS, (oids.start, -math.inf, -math.inf)))
        self._high = dict(zip(_PUSHDOWN_COLUMNS, (oids.stop - 1, math.inf, math.inf)))

    def partitions(self) -> Sequence[ds.InputPartition]:
        (min_oid, west, south), (max_oid, east, north) = (
            self._low.values(),
            self._high.values(),
        )
        # An unbounded box would drop features with only one coordinate, or with NaN, which Spark treats as the largest.
        boxes = (
            [Box(west, east, south, north)]
            if all(map(math.isfinite, (west, east, south, north)))
            else None
        )
        return [
            ds.InputPartition((oids, boxes))
            for oids in _split_range(range(min_oid, max_oid + 1), self._count)
        ]

    def read(self, partition: ds.InputPartition | None) -> Iterator[pa.RecordBatch]:
        return _cast_to_schema(
            self._target.fetch(*partition.value) if partition else (), self._schema
        )


class _FilterPushdownReader(_LayerReader):
    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Tighten the request bounds. They are always inclusive, so every filter is returned for Spark to reapply."""
        for predicate in filters:
            if (column := getattr(predicate, "attribute", None)) in _PUSHDOWN_COLUMNS:
                if isinstance(
                    predicate, ds.EqualTo | ds.GreaterThan | ds.GreaterThanOrEqual
                ):
                    self._low[column] = max(self._low[column], predicate.value)
                if isinstance(predicate, ds.EqualTo | ds.LessThan | ds.LessThanOrEqual):
                    self._high[column] = min(self._high[column], predicate.value)
        return filters


def _cast_to_schema(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (batch.select(schema.names).cast(schema) for batch in batches)
