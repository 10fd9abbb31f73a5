"""Ingestion of uploaded JSON and CSV data with no declared schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siltgate.functions.columns import union_all
from siltgate.operators import json_schema
from siltgate.operators.raw_lines import (
    LINE_ID_COLUMNS,
    filter_by_file_type,
    parse_csv_lines,
    parse_json_lines,
)
from siltgate.sources.datasets import dataset_files, read_dataset
from siltgate.sources.files import Files
from siltgate.sources.scratch import materialize, workspace
from siltgate.sources.store import Store
from siltgate.sources.tables import replace_table
from siltgate.streaming.deliveries import append_new_deliveries
from siltgate.streaming.steps import Source, StreamingTable
from siltgate.streaming.workflow import Workflow

REFERRAL_FIELDS = ("curr_title", "prev_title", "n", "curr_id", "prev_id", "link_type")
NAME_FIELDS = ("year", "first_name", "county", "sex", "count")


def ingest_folder(
    spark: SparkSession, source: str, storage: str, file_format: str
) -> DataFrame:
    """Append new files from a folder to a raw table with an inferred schema."""
    files = Files("uploaded_files", source, file_format, numbered=True)
    raw = StreamingTable(
        "uploaded_rows", reads=files, comment="The files' values, as text."
    )
    return Workflow("uploads", [raw]).run(Store(spark, storage)).table(raw.name)


def load_json_uploads(
    store: Store, lines: DataFrame, as_map: bool = False
) -> DataFrame:
    """Append JSON records from new deliveries to ``uploads_raw``, and return a field summary.

    The schema is inferred on the first run and reused afterwards. The summary also includes fields
    added since then; their values are not lost, because those records retain their raw text. Use
    ``as_map`` to store each record as a single map when the field names are IDs.
    """
    lines = filter_by_file_type(lines, ".json")
    comment = "How often each field is filled in each delivery, and with what."
    counts = append_new_deliveries(
        store, "upload_fields", lines, json_schema.count_fields, comment
    )
    fields = json_schema.describe_fields(counts.read())
    loader = json_schema.load_maps
    if not as_map:
        infer_schema = partial(json_schema.settle_schema, fields)
        schema = store.remembered_schema(
            store.home("uploads_raw"), "records", infer_schema
        )
        loader = partial(json_schema.load_records, schema=schema)
    append_new_deliveries(store, "uploads_raw", lines, loader, "Uploaded JSON records.")
    return fields


def ingest_referral_lines(store: Store, lines: Source) -> DataFrame:
    """Append new JSON lines to ``referral_lines``, which has a fixed schema."""
    raw = StreamingTable(
        "referral_lines",
        reads=lines,
        query=lambda new_lines: parse_json_lines(
            filter_by_file_type(new_lines, ".json"), REFERRAL_FIELDS
        ),
        comment="Uploaded referrals, with the text of broken lines and of those with new fields.",
    )
    return Workflow("uploads", [raw]).run(store).table(raw.name)


def load_name_lines(store: Store, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines once and split them into ``name_lines_bronze`` and ``name_lines_rejects``."""
    with workspace(store.spark) as temp_dir:
        parsed = parse_csv_lines(filter_by_file_type(lines, ".csv"), NAME_FIELDS)
        parsed = materialize(parsed, temp_dir)
        valid = parsed.filter("well_formed").select(*LINE_ID_COLUMNS, *NAME_FIELDS)
        rejected = parsed.filter("NOT well_formed").select(*LINE_ID_COLUMNS, "raw_line")
        return (
            replace_table(
                store, "name_lines_bronze", valid, "Uploaded name counts, as text."
            ),
            replace_table(
                store,
                "name_lines_rejects",
                rejected,
                "Lines that do not fit their header.",
            ),
        )


def json_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON uploads and return their inferred columns and when each first appeared."""
    lines = read_dataset(spark, data_dir, "landing_lines")
    return load_json_uploads(Store.scratch(spark, "uploads"), lines)


def json_ingest_with_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON uploads, flagging malformed lines and schema drift without dropping data."""
    lines = dataset_files(data_dir, "landing_lines")
    raw = ingest_referral_lines(Store.scratch(spark, "uploads"), lines)
    return raw.select(
        *LINE_ID_COLUMNS, "well_formed", "curr_title", "prev_title", "n", "new_fields"
    )


def csv_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV uploads as one row per line, regardless of header case and column order."""
    lines = read_dataset(spark, data_dir, "landing_lines")
    valid, rejected = load_name_lines(Store.scratch(spark, "uploads"), lines)
    flagged = (
        df.withColumn("well_formed", lit(df is valid)) for df in (valid, rejected)
    )
    return union_all(flagged).select(*LINE_ID_COLUMNS, "well_formed", *NAME_FIELDS)
