"""Load geolocated records into point layers with Spark, in batch or streaming mode."""

from geomerge.functions.csv import CsvDialect
from geomerge.functions.geometry import WEB_MERCATOR, WGS84
from geomerge.functions.metrics import GEODESIC, PLANAR, Geodesic
from geomerge.jobs.loads import (
    Load,
    load_exports,
    load_payloads,
    load_records,
    load_uploads,
)
from geomerge.jobs.mirror import audit_deliveries, mirror_layer
from geomerge.jobs.queue import QueueLoad
from geomerge.jobs.remote_queue import RemoteLoad
from geomerge.operators.circle import features_within
from geomerge.operators.differences import layer_differences
from geomerge.operators.placement import Matching, Visibility
from geomerge.operators.routing import Reading
from geomerge.operators.rules import FeedRules, Operation, Rule
from geomerge.session import build_session
from geomerge.sinks.layers import publish_layer, read_layer, store_with_layer
from geomerge.sinks.outbox import Sending, Unacknowledged
from geomerge.sinks.store import TableStore
from geomerge.sources.exports import Export, read_exports, read_large_csv
from geomerge.sources.folders import PayloadFolder
from geomerge.sources.layers import Layer, open_layer
from geomerge.sources.payloads import PayloadFormat, single_feed
from geomerge.sources.remote_layers import Description, RemoteLayer, open_target

__all__ = [
    "GEODESIC",
    "PLANAR",
    "WEB_MERCATOR",
    "WGS84",
    "CsvDialect",
    "Description",
    "Export",
    "FeedRules",
    "Geodesic",
    "Layer",
    "Load",
    "Matching",
    "Operation",
    "PayloadFolder",
    "PayloadFormat",
    "QueueLoad",
    "Reading",
    "RemoteLayer",
    "RemoteLoad",
    "Rule",
    "Sending",
    "TableStore",
    "Unacknowledged",
    "Visibility",
    "audit_deliveries",
    "build_session",
    "features_within",
    "layer_differences",
    "load_exports",
    "load_payloads",
    "load_records",
    "load_uploads",
    "mirror_layer",
    "open_layer",
    "open_target",
    "publish_layer",
    "read_exports",
    "read_large_csv",
    "read_layer",
    "single_feed",
    "store_with_layer",
]
