"""The serving schema: keyed tables written by the batch and speed layers and read by applications."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clickweir.schemas import (
    HOURLY_COUNTS_SCHEMA,
    HOURLY_VISITORS_SCHEMA,
    INT,
    PRODUCT_HOUR_KEY,
    TEXT,
    build_schema,
)
from clickweir.storage.keyed import KeyedTable, TableSpec
from clickweir.storage.paths import Location

SPEED_ACTIVITY = TableSpec(
    "stream_activity_by_product", HOURLY_COUNTS_SCHEMA, PRODUCT_HOUR_KEY
)
BATCH_ACTIVITY = TableSpec(
    "batch_activity_by_product", HOURLY_COUNTS_SCHEMA, PRODUCT_HOUR_KEY
)
BATCH_VISITORS = TableSpec(
    "batch_visitors_by_product", HOURLY_VISITORS_SCHEMA, PRODUCT_HOUR_KEY
)
WORDS = TableSpec("words", build_schema(word=TEXT, count=INT), ("word",))

BATCH_VIEWS = (BATCH_ACTIVITY, BATCH_VISITORS)
VIEWS = (SPEED_ACTIVITY, *BATCH_VIEWS)
TABLES = (*VIEWS, WORDS)

_GENERATION_PREFIX = "generation-"


class ServingSchema:
    """A set of keyed tables under one directory.

    Tables are stored in the latest generation subdirectory. Dropping the schema starts a new generation, so
    the drop is atomic, in-flight reads are not interrupted, and an accidental drop loses no data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def recreate(self) -> "ServingSchema":
        """Drop the schema if it exists, then create it with empty tables."""
        table_defs = {
            spec.name: {"schema": spec.schema.jsonValue(), "key": spec.key}
            for spec in TABLES
        }
        self._folder(self._generation() + 1).create_once(
            lambda staged: (staged / "tables.json").write_json(table_defs)
        )
        return self

    def create_if_missing(self) -> "ServingSchema":
        return self if self._generation() else self.recreate()

    def tables(self) -> dict[str, KeyedTable]:
        """Return all tables by name, using the definitions stored when the schema was created."""
        generation = self._generation()
        if not generation:
            raise FileNotFoundError(f"no serving schema in {self.location.path}")
        generation_dir = self._folder(generation)
        specs = [
            TableSpec(
                name, StructType.fromJson(table_def["schema"]), tuple(table_def["key"])
            )
            for name, table_def in (generation_dir / "tables.json").read_json().items()
        ]
        return {
            spec.name: KeyedTable.inside(self.spark, generation_dir.path, spec)
            for spec in specs
        }

    def table(self, spec: TableSpec) -> KeyedTable:
        return self.tables()[spec.name]

    def _generation(self) -> int:
        suffixes = (
            name.removeprefix(_GENERATION_PREFIX)
            for name in self.location.names()
            if name.startswith(_GENERATION_PREFIX)
        )
        return max(
            (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0
        )

    def _folder(self, generation: int) -> Location:
        return self.location / f"{_GENERATION_PREFIX}{generation:06d}"
