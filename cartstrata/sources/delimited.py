"""Permissive parsing of raw CSV files using the declared schema of their bronze table.

Each file starts with a header line, and its fields map to columns by position. Missing fields and
unparseable numbers become null and extra fields are ignored, so a malformed line never fails a
load.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_csv,
    get,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cartstrata import schemas
from cartstrata.functions.text import is_unparseable, parse_field
from cartstrata.operators.skew import lookup_join
from cartstrata.schemas import STRING, TableSpec
from cartstrata.sources.scratch import materialize


@dataclass(frozen=True)
class Feed:
    """The format of the source files for one bronze table."""

    table: TableSpec
    separator: str
    ends_in_separator: bool = False

    @property
    def field_count(self) -> int:
        return len(self.table.fields) + self.ends_in_separator

    def split(self, lines: DataFrame, line: str) -> DataFrame:
        """Replace the column named by ``line`` with one string column per field."""
        other_columns = [column for column in lines.columns if column != line]
        unquoted = F.split(line, self.separator, len(self.table.fields) + 1)
        quoted = self.parse(
            when(col(line).contains('"'), col(line)), list(self.table.fields)
        )
        fields = [
            when(col("quoted").isNull(), nullif(get("plain", index), lit("")))
            .otherwise(col("quoted")[name])
            .alias(name)
            for index, name in enumerate(self.table.fields)
        ]
        parsed = lines.select(
            *other_columns, unquoted.alias("plain"), quoted.alias("quoted")
        )
        return parsed.select(*other_columns, *fields)

    def parse(self, line: Column, field_names: Sequence[str]) -> Column:
        """Parse a line's leading fields with Spark's CSV parser. Quotes are escaped by doubling.

        The parser fails on lines with too many fields, so extra fields are truncated first.
        """
        field_pattern = f'(?:"(?:[^"]++|"")*+")?[^{self.separator}]*+{self.separator}?'
        truncated = regexp_extract(
            line, rf"\A(?:{field_pattern}){{{len(field_names)}}}", 0
        )
        options = {
            "sep": self.separator,
            "quote": '"',
            "escape": '"',
            "mode": "PERMISSIVE",
        }
        return from_csv(
            truncated, ", ".join(f"{name} string" for name in field_names), options
        )

    def typed_fields(self) -> list[Column]:
        fields = self.table.fields.items()
        return [parse_field(col(name), dtype).alias(name) for name, dtype in fields]


# Delimiters match the suppliers' file formats.
FEEDS = {
    feed.table.name: feed
    for feed in (
        Feed(schemas.SHOP_SALES, ","),
        Feed(schemas.AISLES, ";"),
        Feed(schemas.DEPARTMENTS, ";"),
        Feed(schemas.PRODUCTS, ";", ends_in_separator=True),
        Feed(schemas.ORDERS, ";"),
        Feed(schemas.PRIOR_LINES, ";"),
        Feed(schemas.TRAIN_LINES, ";"),
    )
}


@dataclass(frozen=True)
class RawFolder:
    """A raw input folder, with each feed's files at any depth under ``feed=<table name>/``.

    ``locations`` overrides the file, folder or glob for a table name, relative to ``root``.
    ``deliveries`` maps each ``delivery=`` folder of part files to its original ``file_name``.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    deliveries: DataFrame | None = None

    def __post_init__(self) -> None:
        if unknown := sorted(self.locations.keys() - FEEDS.keys()):
            raise ValueError(f"no such feed: {unknown}; the feeds are {list(FEEDS)}")

    def path(self, table: TableSpec) -> str:
        return f"{self.root}/{self.locations.get(table.name, f'feed={table.name}')}"

    def read(self, table: TableSpec) -> DataFrame:
        """Read the business fields of ``table``, with one row per data line in its files."""
        return self._texts(self.spark.read, table).select(
            *FEEDS[table.name].typed_fields()
        )

    def watch(self, table: TableSpec, files_per_batch: int) -> DataFrame:
        """Stream the rows of new files for ``table``, each with its source ``file_name``."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        df = self._texts(reader, table)
        name = url_decode(
            replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
        )
        if self.deliveries is not None:
            df = df.withColumn(
                "delivery", regexp_extract("uri", "/delivery=([^/]+)/", 1)
            )
            df = lookup_join(df, materialize(self.deliveries), ["delivery"])
            name = coalesce("file_name", name)
        return df.select(name.alias("file_name"), *FEEDS[table.name].typed_fields())

    def unreadable_numbers(self, table: TableSpec) -> DataFrame:
        """Count the lines for each unparseable numeric value that would be loaded as null."""
        invalid_values = [
            when(is_unparseable(col(name), dtype), col(name)).alias(name)
            for name, dtype in table.fields.items()
            if dtype != STRING
        ]
        return (
            self._texts(self.spark.read, table)
            .unpivot([], invalid_values, "column_name", "text")
            .filter(col("text").isNotNull())
            .groupBy(lit(table.name).alias("feed"), "column_name", "text")
            .agg(count("*").alias("line_count"))
        )

    def _texts(
        self, reader: DataFrameReader | DataStreamReader, table: TableSpec
    ) -> DataFrame:
        """Read a feed's fields as strings, along with the source file ``uri``.

        The CSV reader only skips headers and blank lines, since no line contains its delimiter.
        """
        reader = reader.options(
            header=True, recursiveFileLookup=True, sep="\r", quote=""
        )
        lines = reader.schema("line string").csv(self.path(table))
        lines = lines.withColumn("uri", col("_metadata.file_path"))
        return FEEDS[table.name].split(lines, "line")
