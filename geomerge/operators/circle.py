"""Radius query around a single point that avoids a full scan of a stored layer."""

from pyspark.sql import DataFrame

from geomerge.functions.boxes import Box, in_any_box
from geomerge.functions.geometry import Point
from geomerge.functions.sql import double
from geomerge.sources.layers import GEOM, Layer


def features_within(layer: Layer, x: float, y: float, radius: float) -> DataFrame:
    """Return the features within ``radius`` of a point given in the layer's units, each with its ``distance``.

    Only the areas that intersect the circle's bounding box are read. The box is also pushed down to the scan as
    literals, so row groups and pages that are out of range on either axis are skipped.
    """
    boxes = Box(x, x, y, y).widened(radius, layer.srid)
    distance = layer.metric.distance(Point(double(x), double(y)), GEOM)
    candidates = layer.touching(boxes).features.where(
        f"{in_any_box(boxes, GEOM)} AND {layer.is_located}"
    )
    return candidates.selectExpr("*", f"{distance} AS distance").where(
        f"distance <= {double(radius)}"
    )
