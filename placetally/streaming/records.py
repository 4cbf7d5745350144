"""Streams that clean and aggregate raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_if, lit, struct

from placetally.plans.cleaning import get_valid_rows, get_rejected_rows
from placetally.plans.records import (
    RECORD_KEY,
    with_cleaned_columns,
    has_name,
    is_valid,
    with_size_columns,
)
from placetally.schemas import INPUT_TABLES
from placetally.sources.files import run_concurrently
from placetally.sources.stored import AppendTable, KeyedTable
from placetally.streaming.base import TableStream
from placetally.streaming.redelivery import drop_redelivered_rows

_TYPED_COLUMNS_SCHEMA = "country_clean string, percentage_numeric double"


class CleanRecordsStream(TableStream):
    """Deduplicates records, routing valid ones to ``clean`` and the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        base_schema = f"{INPUT_TABLES['scraped_rows']}, {_TYPED_COLUMNS_SCHEMA}"
        population_schema = "population_numeric bigint, population_category string"
        self.clean = AppendTable(
            spark, self.path("clean"), f"{base_schema}, {population_schema}"
        )
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), f"{base_schema}, reason string"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_new_rows(table: AppendTable, df: DataFrame) -> bool:
            return table.append(
                drop_redelivered_rows(df, table, batch_id, RECORD_KEY, "scraped_at"),
                batch_id,
            )

        records_df = batch_df.distinct()
        run_concurrently(
            self.spark,
            [
                lambda: append_new_rows(
                    self.clean, with_size_columns(get_valid_rows(records_df))
                ),
                lambda: append_new_rows(
                    self.quarantine, with_cleaned_columns(get_rejected_rows(records_df))
                ),
            ],
        )

    def read(self) -> DataFrame:
        """Return the union of both tables, with ``destination`` identifying each row's table."""
        clean_df = self.clean.read().withColumn("destination", lit("clean"))
        quarantine_df = self.quarantine.read().withColumn(
            "destination", lit("quarantine")
        )
        return clean_df.unionByName(quarantine_df, allowMissingColumns=True)


class DailyQualityStream(TableStream):
    """Maintains total, valid and invalid record counts per scrape date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = AppendTable(
            spark,
            self.path("seen"),
            "run_id bigint, rank bigint, scraped_at timestamp_ntz, valid boolean",
        )
        self.days = KeyedTable(
            spark,
            self.path("days"),
            "day date, total_records bigint, valid_records bigint, invalid_records bigint, "
            "last_scraped_at timestamp_ntz",
            ["day"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_cleaned_columns(stream_df).select(
            *RECORD_KEY, "scraped_at", is_valid().alias("valid")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        new_records_df = drop_redelivered_rows(
            batch_df.distinct(), self.seen, batch_id, RECORD_KEY, "scraped_at"
        )
        self.seen.append(new_records_df, batch_id)
        count_exprs = {
            "total_records": count("*"),
            "valid_records": count_if("valid"),
            "invalid_records": count_if(~col("valid")),
        }
        batch_counts_df = (
            self.seen.read_commits([batch_id])
            .groupBy(col("scraped_at").cast("date").alias("day"))
            .agg(
                *(expr.alias(name) for name, expr in count_exprs.items()),
                F.max("scraped_at").alias("last_scraped_at"),
            )
        )
        merged_df = (
            batch_counts_df.unionByName(
                self.days.read(before=batch_id).join(
                    batch_counts_df, "day", "left_semi"
                )
            )
            .groupBy("day")
            .agg(
                *(F.sum(name).alias(name) for name in count_exprs),
                F.max("last_scraped_at").alias("last_scraped_at"),
            )
        )
        self.days.upsert(merged_df, batch_id)

    def read(self) -> DataFrame:
        return self.days.read()


class LatestFiguresStream(TableStream):
    """Maintains the most recently scraped valid figure for each place.

    A streaming max aggregation by name keeps one state row per place and is unaffected by arrival
    order or duplicates. Each batch emits only the places present in its input.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.figures = KeyedTable(
            spark,
            self.path("figures"),
            "country_clean string, run_id bigint, rank bigint, population_numeric bigint, "
            "date string, scraped_at timestamp_ntz",
            ["country_clean"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # The max of these structs is the latest record, with ties broken by lowest rank.
        precedence = bitwise_not("rank").alias("precedence")
        figure_struct = struct(
            "scraped_at", "run_id", precedence, "rank", "population_numeric", "date"
        )
        return (
            with_cleaned_columns(stream_df)
            .filter(is_valid() & has_name())
            .groupBy("country_clean")
            .agg(F.max(figure_struct).alias("latest"))
            .select("country_clean", "latest.*")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.figures.upsert(batch_df, batch_id):
            # Force evaluation: Spark commits state only if the batch is computed, even on a replay.
            batch_df.write.format("noop").mode("overwrite").save()

    def read(self) -> DataFrame:
        return self.figures.read()
