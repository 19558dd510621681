"""Read a dataset: a folder of Parquet tables containing deliveries, a stored release and the job log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import SPARES
from sparedock.functions.rows import build_schema_ddl
from sparedock.runtime.files import Folder, glob_escaped
from sparedock.runtime.sizing import repartition_if_small
from sparedock.sinks.job_log import UPDATE_SCHEMA

# Maps each target table of the stored release to its name in a dataset.
STORED_TABLES = {
    "t042": "stored_countries",
    "t200": "stored_articles",
    "t203": "stored_references",
    "t400": "stored_linkages",
}

SCHEMAS = {
    "delivery_lines": "delivery string, file_path string, line_no bigint, line string, received_at timestamp",
    "delivery_listing": "delivery string, is_folder boolean, modified_at timestamp",
    "remote_archives": "archive_name string, modified_at timestamp, content binary",
    "delimited_files": "delivery string, file_path string, modified_at timestamp, content binary",
    "catalog_columns": (
        "table_name string, ordinal int, column_name string, data_type string, char_max_len int, "
        "numeric_precision int, numeric_scale int, is_nullable boolean, key_position int, parent_table string"
    ),
    "position_map": (
        "row_no bigint, table_name string, db_column_ordinal string, db_column_name string, pg_type string, "
        "pdf_record_length string, pos_0based_start string, field_length string"
    ),
    "job_updates": UPDATE_SCHEMA,
    "number_searches": "search_id bigint, searched_at timestamp, term string",
    **{name: build_schema_ddl(SPARES[table]) for table, name in STORED_TABLES.items()},
}


@dataclass(frozen=True)
class Dataset:
    """Reads dataset tables with their declared schemas. Each table is a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.path(name)).exists()

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            glob_escaped(self.path(name))
        )

    def stream(self, name: str, max_bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Read the table as a stream that picks up new files."""
        # The file stream source requires a folder or a glob. Using a glob lets the path be a single file too.
        glob_pattern = glob_escaped(self.path(name)).removesuffix("t") + "[t]"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            glob_pattern
        )

    def lines(self, *, spread: bool = False, arrival: bool = False) -> DataFrame:
        """Return the delivery lines, including ``received_at`` if ``arrival`` is set.

        Set ``spread`` to repartition a small input when most of its lines will be parsed.
        """
        lines_df = (
            self.table("delivery_lines")
            if arrival
            else self.table("delivery_lines").drop("received_at")
        )
        return repartition_if_small(lines_df) if spread else lines_df

    def stored(self, *tables: str) -> dict[str, DataFrame]:
        """Return the given tables of the stored release (all by default), keyed by target table name."""
        return {
            table: self.table(STORED_TABLES[table]) for table in tables or STORED_TABLES
        }
