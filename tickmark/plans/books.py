"""Access to a corporate group's tables, stored in one folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickmark import session
from tickmark.sources import folders, readers, schemas, scratch


class Books:
    """Table paths and schema-validated readers. The constructor applies `session.REQUIRED`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        session.set_defaults(spark, session.REQUIRED)
        self.spark = spark
        self.folder = folder
        self.gl = self.path("general_ledger")
        self.tb = self.path("trial_balance")

    def path(self, table_name: str) -> str:
        return folders.join_path(self.folder, f"{table_name}.parquet")

    def new_output(self, *path_parts: str) -> str:
        """Return the path of a new job output folder, with any `path_parts` appended."""
        return folders.join_path(scratch.new_folder(self.spark, "output"), *path_parts)

    def ledger(self) -> DataFrame:
        return readers.read_validated(self.spark, self.gl, schemas.LEDGER_SCHEMA)

    def balance(self) -> DataFrame:
        return readers.read_validated(self.spark, self.tb, schemas.BALANCE_SCHEMA)

    def feed(self) -> DataFrame:
        return readers.read_validated(
            self.spark, self.path("ledger_feed"), schemas.FEED_SCHEMA
        )

    def reviews(self) -> DataFrame:
        return readers.read_validated(
            self.spark, self.path("journal_reviews"), schemas.REVIEWS_SCHEMA
        )

    def chart(self) -> DataFrame:
        return readers.read_validated(
            self.spark, self.path("chart_of_accounts"), schemas.CHART_SCHEMA
        )

    def units(self) -> DataFrame:
        return readers.read_validated(
            self.spark, self.path("business_units"), schemas.UNITS_SCHEMA
        )
