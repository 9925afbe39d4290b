"""Command-line interface: load a folder of files into a stored layer, or run a job on a data directory."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from geomerge.catalog import harvest, targets
from geomerge.functions.csv import CsvDialect
from geomerge.functions.geometry import SRID_BY_NAME
from geomerge.jobs import layer_jobs, payload_jobs, record_jobs
from geomerge.jobs.loads import load_exports
from geomerge.jobs.queue import QueueLoad
from geomerge.models import match_radius, regions
from geomerge.models import loads as load_models
from geomerge.operators.placement import DEFAULT_RADIUS, Matching
from geomerge.operators.records import COORDINATE_FIELDS
from geomerge.operators.routing import Reading
from geomerge.operators.rules import Operation, Rule
from geomerge.reports import (
    clusters,
    counters,
    feeds,
    geometry,
    load_log,
    matching,
    payloads,
    records,
)
from geomerge.session import build_session
from geomerge.sinks.layers import publish_layer, read_layer
from geomerge.sinks.store import TableStore
from geomerge.sources.exports import Export
from geomerge.sources.folders import PayloadFolder
from geomerge.sources.layers import open_layer
from geomerge.sources.payloads import (
    CSV,
    JSON,
    SINGLE_FEED_ID,
    PayloadFormat,
    single_feed,
)
from geomerge.streaming import hit_monitors, inventory, load_monitor, loads
from geomerge.streaming.runner import await_final_version

_JOB_MODULES = (
    *(payload_jobs, record_jobs, layer_jobs),
    *(loads, hit_monitors, load_monitor, inventory),
    *(payloads, records, geometry, matching, clusters, counters, feeds, load_log),
    *(harvest, targets),
    *(regions, load_models, match_radius),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
"""Job registry: the public functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse ``arguments`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("geomerge").setLevel(logging.INFO)
    try:
        options.command(options)
    except ValueError as error:
        parser.exit(2, f"geomerge: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geomerge", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    create_parser = add_command("create", _create)
    create_parser.add_argument(
        "layer", help="a Parquet table with the columns oid and geom"
    )
    create_parser.add_argument("store")
    create_parser.add_argument(
        "--spatial-reference", choices=SRID_BY_NAME, default="Wgs84"
    )
    create_parser.add_argument(
        "--area-side", type=float, help="keep one folder per square of this side"
    )
    create_parser.add_argument(
        "--area-limit", type=int, help="or keep areas of at most so many features"
    )

    load_parser = add_command("load", _load)
    bulk_parser = add_command("bulk", _bulk)
    for command_parser in (load_parser, bulk_parser):
        add = command_parser.add_argument
        add("path")
        add("store")
        add("--file-type", choices=[CSV, JSON], required=True)
        add("--fields", required=True, help="such as 'name;latitude;longitude;hit'")
        add(
            "--operation",
            choices=[operation.value for operation in Operation],
            required=True,
        )
        add(
            "--updates",
            help="such as --updates='-stock;+hit;name'; by default every field is assigned",
        )
        add("--radius", type=float, default=DEFAULT_RADIUS)
        add(
            "--spatial-reference",
            choices=SRID_BY_NAME,
            help="of fields x and y; by default the layer's",
        )
        add("--charset", default="UTF-8")
        add(
            "--header", action="store_true", help="skip the first line of each CSV file"
        )
        add("--separator", default=CsvDialect.separator)
        add("--quote", default=CsvDialect.quote)
    load_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="publish after so many files; by default after all",
    )
    load_parser.add_argument(
        "--id-pattern",
        help="a regular expression whose group finds the queue number in a file name",
    )
    load_parser.add_argument(
        "--watch",
        metavar="INTERVAL",
        help="keep looking for new files, such as every '1 minute'",
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output")

    add_command("jobs", _list_jobs)
    return parser


def _create(options: argparse.Namespace) -> None:
    """Publish a Parquet table of points as the layer of a store."""
    spark = _create_session(options)
    layer = open_layer(spark, options.layer, SRID_BY_NAME[options.spatial_reference])
    version = publish_layer(
        TableStore(spark, options.store), layer, options.area_side, options.area_limit
    )
    print(json.dumps({"version": version.number, "fields": layer.fields}))


def _load(options: argparse.Namespace) -> None:
    """Incrementally load new files from a folder into a store's layer."""
    spark = _create_session(options)
    store = TableStore(spark, options.store)
    folder = PayloadFolder(
        options.path, SINGLE_FEED_ID, options.id_pattern, options.files_per_batch
    )
    feed = single_feed(
        spark, options.file_type, options.fields, options.charset, options.header
    )
    payload_format = PayloadFormat(
        CsvDialect(options.separator, options.quote), [options.charset]
    )
    rule = Rule(options.operation, options.updates)
    match_config = Matching(options.radius)
    read_config = Reading(payload_format, COORDINATE_FIELDS, options.spatial_reference)

    initial_version = store.latest().number
    if options.watch:
        trigger = {"processingTime": options.watch}
        query = loads.start_payload_load(
            folder, feed, store, rule, match_config, read_config, trigger, keep_log=True
        )
        version = await_final_version(query, store)
    else:
        version = QueueLoad(
            folder, feed, rule, match_config, read_config, keep_log=True
        ).run(store)
    print(
        json.dumps(
            {
                "version": version.number,
                **(version.summary if version.number > initial_version else {}),
            }
        )
    )


def _bulk(options: argparse.Namespace) -> None:
    """Load exports of any size into a store's layer, rejecting only invalid records. Each run reloads all files."""
    store = TableStore(_create_session(options), options.store)
    dialect = CsvDialect(options.separator, options.quote)
    fields = options.fields.split(";")
    export = Export(
        options.path,
        options.file_type,
        fields,
        options.charset,
        options.header,
        dialect,
    )
    rule = Rule(options.operation, options.updates)
    match_config = Matching(options.radius)
    version = load_exports(
        read_layer(store.latest()),
        [export],
        rule,
        match_config,
        options.spatial_reference,
    ).publish(store)
    print(json.dumps({"version": version.number, **version.summary}))


def _run(options: argparse.Namespace) -> None:
    """Run a job on a data directory and publish its output as the "result" table of a store."""
    spark = _create_session(options)
    job = JOBS[options.job]
    job_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    version = TableStore(spark, options.output).replace(
        result=job(spark, options.data_dir, **job_kwargs)
    )
    version.read("result").show()


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to the "run" command."""
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)
