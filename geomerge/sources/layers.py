"""Layers: tables of point features."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from geomerge.functions.boxes import Box
from geomerge.functions.geometry import WEB_MERCATOR, WGS84, Point, in_degree_range
from geomerge.functions.metrics import GEODESIC, PLANAR, DistanceMetric
from geomerge.functions.numbers import is_finite
from geomerge.functions.sql import Sql, first_matching_label
from geomerge.plans.checkpoints import observe_metrics
from geomerge.sources.tables import table_path

log = logging.getLogger(__name__)

POINT_TYPE = "struct<x:double,y:double,z:double,srid:int>"
GEOM = Point.of("geom")
_HAS_FINITE_COORDS = f"({is_finite(GEOM.x)} AND {is_finite(GEOM.y)})"


class FieldType(StrEnum):
    """The attribute types that input records can populate."""

    INTEGER = "INTEGER"
    DOUBLE = "DOUBLE"
    TEXT = "TEXT"


_FIELD_TYPES = {
    IntegerType: FieldType.INTEGER,
    LongType: FieldType.INTEGER,
    DoubleType: FieldType.DOUBLE,
    StringType: FieldType.TEXT,
}


@dataclass(frozen=True, eq=False)
class Layer:
    """A table of features with a unique ``oid``, a point ``geom`` and any other attributes.

    :param srid: the spatial reference of all points: ``WGS84``, ``WEB_MERCATOR``, or None for plain x and y.
        The ``srid`` stored in each point is preserved but never relied on.
    """

    features: DataFrame
    srid: int | None = WGS84

    def __post_init__(self) -> None:
        dtypes = dict(self.features.dtypes)
        if dtypes.get("geom") != POINT_TYPE:
            raise ValueError(
                f"a layer needs point geometry, a column geom {POINT_TYPE}; found {dtypes.get('geom')}"
            )
        if dtypes.get("oid") not in ("int", "bigint"):
            raise ValueError("a layer needs an integer column oid")
        if self.srid not in (WGS84, WEB_MERCATOR, None):
            raise ValueError(f"unknown spatial reference {self.srid}")

    @property
    def schema(self) -> StructType:
        """The schema of the features DataFrame."""
        return self.features.schema

    @cached_property
    def fields(self) -> dict[str, FieldType]:
        """The attributes that input records can populate. Loads pass all other columns through unchanged."""
        return {
            field.name: _FIELD_TYPES[type(field.dataType)]
            for field in self.schema
            if field.name != "oid" and type(field.dataType) in _FIELD_TYPES
        }

    @property
    def metric(self) -> DistanceMetric:
        """The default distance metric: geodesic metres for WGS84, otherwise planar distance in the layer's units."""
        return GEODESIC if self.srid == WGS84 else PLANAR

    @property
    def is_located(self) -> Sql:
        """A predicate that is true if a feature's coordinates are valid for matching, and false or null otherwise."""
        return in_degree_range(GEOM) if self.srid == WGS84 else _HAS_FINITE_COORDS

    @property
    def geometry_state(self) -> Sql:
        """An expression that classifies the geometry as ``located``, ``missing``, ``empty`` or ``out_of_range``."""
        return first_matching_label(
            {
                "located": self.is_located,
                "out_of_range": _HAS_FINITE_COORDS,
                "missing": "geom IS NULL",
            },
            "empty",
        )

    def last_oid(self) -> int:
        """Return the maximum oid, or 0 if the layer is empty."""
        return observe_metrics(
            self.features.selectExpr("oid"), last="coalesce(max(oid), 0)"
        )["last"]

    def around(
        self, points: DataFrame, radius: float, metric: DistanceMetric
    ) -> "Layer":
        """Return a layer with at least the features within ``radius`` of the ``x`` and ``y`` of any row in ``points``.

        The base implementation does no pruning and returns the whole layer.
        """
        return self

    def touching(self, boxes: Iterable[Box]) -> "Layer":
        """Return a layer with at least the features inside any of the bounding boxes."""
        return self

    def points(self, *columns: Sql) -> DataFrame:
        """Select ``oid``, ``x``, ``y`` and the given columns from the features with valid coordinates."""
        return self.features.where(self.is_located).selectExpr(
            "oid", "geom.x AS x", "geom.y AS y", *columns
        )


def open_layer(spark: SparkSession, path: str, srid: int | None = WGS84) -> Layer:
    """Open a Parquet table as a layer, inferring its schema."""
    layer = Layer(spark.read.parquet(path), srid)
    log.info("layer %s has the fields %s", path, layer.features.dtypes)
    return layer


def open_places(spark: SparkSession, data_dir: str) -> Layer:
    """Open the ``places`` layer (hit counters, in WGS84) from a data directory."""
    return open_layer(spark, table_path(data_dir, "places"), WGS84)


def open_assets(spark: SparkSession, data_dir: str) -> Layer:
    """Open the ``assets`` layer (street equipment, in Web Mercator) from a data directory."""
    return open_layer(spark, table_path(data_dir, "assets"), WEB_MERCATOR)
