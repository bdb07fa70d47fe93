"""Access tables by name through the Spark catalog, regardless of the underlying connector."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.scratch import create_scratch_folder


class NamedTables:
    """The tables in one namespace, such as ``films`` or ``lake.films``, created if it is missing.

    New tables use ``table_format`` and ``options``. Existing tables are read in their own format.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.table_format = table_format
        self.options = dict(options or {})
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
        )

    def read(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(f"{self.namespace}.{name}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result.

        Whether the overwrite is atomic for readers depends on the catalog.
        """
        qualified_name = f"{self.namespace}.{name}"
        df.write.saveAsTable(
            qualified_name, self.table_format, "overwrite", **self.options
        )
        return self.read(name)


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create a namespace located in the shared scratch directory, and return its name."""
    name = f"reelwise_{uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {name} LOCATION :folder",
        {"folder": create_scratch_folder(spark)},
    )
    return name
