"""Schemas and readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "feeds": """feed_id bigint, feed_name string, file_type string, charset string, has_header boolean,
        operation string, field_list string, update_list string""",
    "payloads": "payload_id bigint, feed_id bigint, file_name string, sent_at timestamp, body binary",
    "hit_records": """seq bigint, upload_id bigint, feed_id bigint, received_at timestamp, logged_at timestamp,
        name string, latitude string, longitude string, hit string, score string, remark string""",
    "survey_records": """seq bigint, upload_id bigint, device_id bigint, logged_at timestamp,
        spatial_reference string, x string, y string, z string, latitude string, longitude string,
        name string, stock string, volume string""",
    "area_searches": "search_id bigint, latitude double, longitude double, radius int",
    "load_log": """load_id bigint, feed_id bigint, file_name string, started_at timestamp, operation string,
        payload_bytes bigint, records bigint, duration_ms bigint, status string""",
    "catalog_docs": """doc_id bigint, server_url string, folder string, service string, fetched_at timestamp,
        body string""",
    "layer_schemas": """schema_id bigint, server_url string, folder string, service string, layer_name string,
        editable boolean, geometry_type string, layer_fields array<struct<name: string, type: string>>""",
    "layer_targets": """target_id bigint, server_url string, folder string, service string, layer_name string,
        operation string, field_list string, update_list string, spatial_reference string,
        batch_size int, radius int""",
}
SCHEMAS["survey_feeds"] = f"{SCHEMAS['feeds']}, spatial_reference string, radius int"
SCHEMAS["survey_payloads"] = SCHEMAS["payloads"]


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
