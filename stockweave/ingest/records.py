"""Parse and validate CSV records using the header of each record's source file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, inline, size, struct, when
from pyspark.sql.types import StructType

from stockweave.functions.csv_text import is_present, split_fields, parse_value
from stockweave.functions.numeric import flag
from stockweave.ingest.feeds import STAGING_TABLES, TYPED_COLUMNS
from stockweave.ingest.headers import parse_header_layouts, position_column_name
from stockweave.operators.joins import broadcast_if_small, lookup
from stockweave.operators.rows import literal_rows
from stockweave.sources.csv_files import Delivery
from stockweave.sources.scratch import reliable_checkpoint

# These errors make the field-to-column mapping ambiguous, so the record is rejected.
REJECTION_REASONS = ("header_clash", "too_many_fields")


class RecordReader:
    """Parses a delivery's records into the staging schemas.

    Each distinct header is parsed once and joined to its records without shuffling them.
    Selecting fields by name also handles schema drift between feeds: columns that are not in
    the schema are dropped, and schema columns missing from a file are null.
    """

    def __init__(self, delivery: Delivery):
        self._records = delivery.records
        layouts = parse_header_layouts(delivery.headers)
        if delivery.headers.isLocal():
            # Collect now, or Spark would evaluate the layouts while planning each load, which is not thread-safe.
            self._layouts = literal_rows(
                layouts.sparkSession, layouts.collect(), layouts.schema.toDDL()
            )
        else:
            self._layouts = broadcast_if_small(reliable_checkpoint(layouts))

    def parse(self, table_name: str) -> DataFrame:
        """Parse all records from a staging table's feeds into its schema, adding validation columns.

        For invalid records, ``problem`` holds the first error and ``source`` the raw record.
        ``refused`` is 1 if fields cannot be mapped to columns; other errors only produce nulls.
        """
        table = STAGING_TABLES[table_name]
        return self._parse(
            self._records.filter(col("feed").isin(*table.feeds)), table.schema
        )

    def rows(self, table_name: str) -> DataFrame:
        """Return the accepted rows for a staging table, cast to its schema."""
        return get_accepted_rows(self.parse(table_name))

    def faults(self) -> DataFrame:
        """Return all invalid records in the delivery, in the format of :func:`get_invalid_records`."""
        return get_invalid_records(self._parse(self._records, TYPED_COLUMNS))

    def _parse(self, records: DataFrame, schema: StructType) -> DataFrame:
        n_fields = size("fields")
        header_width = col("header_width")
        layout_error = (
            when(col("header_clash"), "header_clash")
            .when(n_fields > header_width, "too_many_fields")
            .when(n_fields < header_width, "too_few_fields")
        )
        raw_df = _select_with_barrier(
            lookup(
                records.withColumn("fields", split_fields(col("record_text"))),
                self._layouts,
                ["header_line"],
            ),
            *[
                get("fields", position_column_name(name)).alias(name)
                for name in schema.names
            ],
            layout_error.alias("problem"),
            struct(*records.columns).alias("source"),
        )

        columns_to_validate = [
            name for name in schema.names if name in TYPED_COLUMNS.names
        ]
        typed_df = _select_with_barrier(
            raw_df,
            *[
                parse_value(col(column.name), column.dataType).alias(column.name)
                for column in schema
            ],
            sum(flag(is_present(col(name))) for name in columns_to_validate).alias(
                "n_given"
            ),
            col("problem"),
            col("source"),
        )

        n_valid = sum(flag(col(name).isNotNull()) for name in columns_to_validate)
        error_code = coalesce("problem", when(n_valid < col("n_given"), "bad_value"))
        return typed_df.withColumn("problem", error_code).select(
            *schema.names,
            "problem",
            flag(col("problem").isin(*REJECTION_REASONS)).alias("refused"),
            when(col("problem").isNotNull(), col("source")).alias("source"),
        )


def _select_with_barrier(df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` behind an optimization barrier, so Spark cannot merge adjacent steps into it.

    Without it, Spark inlines the parsing expressions into every downstream filter and generates a
    single method too large for the JVM to compile. Either makes reads several times slower.
    """
    return df.select(inline(array(struct(*columns))))


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Filter out rejected records and drop the validation columns."""
    return parsed.filter(col("refused") == 0).drop("problem", "refused", "source")


def get_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return the raw records that failed validation, with their error code and rejection flag."""
    return parsed.filter(col("problem").isNotNull()).select(
        "source.*", "problem", "refused"
    )
