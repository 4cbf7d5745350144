"""Streams that parse fetched pages into records."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from placetally.functions.urls import AllowList
from placetally.plans.extraction import page_results, parse_pages, raw_records
from placetally.plans.transform import transform_pages
from placetally.schemas import RAW_FIELDS, build_transformed_schema
from placetally.sources.files import store
from placetally.sources.folders import join_path, scratch_folder
from placetally.sources.stored import AppendTable
from placetally.streaming.base import TableStream
from placetally.streaming.redelivery import drop_redelivered_rows

_PAGE_RESULTS_SCHEMA = (
    "snapshot_id bigint, fetched_at timestamp_ntz, success boolean, error string, "
    "total_records bigint, valid_records bigint, invalid_records bigint"
)


class _PageStream(TableStream):
    """Appends each page's output rows to ``records`` and its parse result to ``page_results``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, allow_list: AllowList
    ):
        super().__init__(spark, folder)
        self.allow = allow_list
        self.records = AppendTable(spark, self.path("records"), schema)
        self.page_results = AppendTable(
            spark, self.path("page_results"), _PAGE_RESULTS_SCHEMA
        )

    @abstractmethod
    def rows_of(self, pages_df: DataFrame) -> DataFrame:
        """Return the rows to append for the given parsed pages."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "pages") as scratch_dir:
            pages_df = store(
                parse_pages(batch_df, self.allow), join_path(scratch_dir, "parsed")
            )
            pages_df = drop_redelivered_rows(
                pages_df, self.page_results, batch_id, ["snapshot_id"], "fetched_at"
            )
            self.records.append(self.rows_of(pages_df), batch_id)
            self.page_results.append(page_results(pages_df), batch_id)

    def read(self) -> DataFrame:
        return self.records.read()


class ExtractedPagesStream(_PageStream):
    """Appends the raw records extracted from each page."""

    def __init__(
        self, spark: SparkSession, folder: str, allow_list: AllowList = AllowList()
    ):
        fields_ddl = ", ".join(f"{name} string" for name in RAW_FIELDS)
        super().__init__(
            spark, folder, f"snapshot_id bigint, rank bigint, {fields_ddl}", allow_list
        )

    def rows_of(self, pages_df: DataFrame) -> DataFrame:
        return raw_records(pages_df)


class TransformedPagesStream(_PageStream):
    """Appends each page's transformed records with the batch's processing timestamp."""

    def __init__(
        self, spark: SparkSession, folder: str, allow_list: AllowList = AllowList()
    ):
        super().__init__(
            spark, folder, build_transformed_schema("snapshot_id"), allow_list
        )

    def rows_of(self, pages_df: DataFrame) -> DataFrame:
        return transform_pages(raw_records(pages_df))
