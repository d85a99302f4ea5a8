"""Table names and storage paths for all job outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cartloom.config import OutputPaths
from cartloom.execution import new_scratch_path
from cartloom.sources.store import BucketedTable, KeyedTable, StoredTable

RULES_ARTIFACT = "fpgrowth_rules"
FACTORS_ARTIFACT = "als_model"


class Workspace:
    """The processed tables, models, reports and published recommendations of one deployment."""

    def __init__(self, spark: SparkSession, paths: OutputPaths) -> None:
        self.spark = spark
        self.folders = paths

        self.master = BucketedTable(
            spark, f"{paths.processed}/master_prior", "order_id"
        )
        self.clean_lines = KeyedTable(spark, f"{paths.processed}/df_full", ["order_id"])
        self.mining_sample = StoredTable(spark, f"{paths.processed}/df_apriori")
        self.purchase_frequency = KeyedTable(
            spark, f"{paths.processed}/purchase_frequency", ["user_id", "product_id"]
        )
        self.orders = KeyedTable(spark, f"{paths.processed}/orders", ["order_id"])
        self.accepted_orders = StoredTable(spark, f"{paths.processed}/accepted_orders")
        self.quarantine = StoredTable(
            spark, f"{paths.processed}/quarantined_order_lines"
        )

        self.rules = StoredTable(spark, f"{paths.models}/{RULES_ARTIFACT}")
        self.factors = StoredTable(spark, f"{paths.models}/{FACTORS_ARTIFACT}")

        self.evaluation = self.report("evaluation_results")
        self.monitoring = self.report("monitor_report")
        self.published_lists = StoredTable(spark, f"{paths.recommendations}/lists")

    @classmethod
    def under(cls, spark: SparkSession, root: str | None = None) -> Workspace:
        """Create a workspace under ``root``, by default a new path in the checkpoint directory."""
        return cls(spark, OutputPaths.under(str(root or new_scratch_path(spark))))

    def report(self, name: str) -> StoredTable:
        """Return the named table in the reports directory."""
        return StoredTable(self.spark, f"{self.folders.reports}/{name}")
