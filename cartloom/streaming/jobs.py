"""The five streaming jobs. Each is a class with ``start`` and ``read``, bound to a workspace."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartloom.config import StreamSettings
from cartloom.execution import broadcast_if_small, repartition_by_row_count, materialize
from cartloom.functions.status import ERROR, OK
from cartloom.functions.validity import in_range
from cartloom.jobs import datasets
from cartloom.jobs.train import load_rules
from cartloom.operators.basket_stats import size_counts
from cartloom.operators.baskets import MIN_PRODUCTS
from cartloom.operators.catalog import with_catalog
from cartloom.operators.cleaning import with_time_features
from cartloom.operators.drift import size_drift
from cartloom.operators.matrices import confidence
from cartloom.operators.ranking import get_first_per_group
from cartloom.operators.recommend import cart_offers, rules_for_carts
from cartloom.sources.tables import SourceTables
from cartloom.sources.workspace import Workspace
from cartloom.streaming import feed
from cartloom.streaming.sink import BatchTransform, LiveTable


@dataclass(frozen=True)
class FeedJob(ABC):
    """Base class for jobs that stream the source feed into the workspace and resume on restart."""

    source: SourceTables
    workspace: Workspace
    settings: StreamSettings = StreamSettings()

    @abstractmethod
    def start(self) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def catch_up(self) -> DataFrame:
        """Run the streaming query until it terminates, and return its output."""
        self.start().awaitTermination()
        return self.read()

    def _lines(self) -> DataFrame:
        return feed.read_feed(self.source, self.settings.files_per_batch)


class EnrichedLines(FeedJob):
    """Append deduplicated lines, enriched with catalog names and time features."""

    @property
    def table(self) -> LiveTable:
        """The enriched lines."""
        return LiveTable(
            self.source.spark, f"{self.workspace.folders.processed}/live_lines"
        )

    def start(self) -> StreamingQuery:
        stream = feed.deduplicate_lines(self._lines())
        # Micro-batches have no AQE to split skewed product keys, so broadcast based on row counts.
        tables = (self.source.products, self.source.aisles, self.source.departments)
        catalog = [broadcast_if_small(table, table.count()) for table in tables]

        def enrich_lines(lines: DataFrame, _: int) -> DataFrame:
            return with_time_features(with_catalog(lines, *catalog))

        return self.table.follow(stream, enrich_lines, self.settings)

    def read(self) -> DataFrame:
        return self.table.read()


class UserProductCounts(FeedJob):
    """Incrementally update historical user-product counts and confidences from live baskets."""

    KEY = ("user_id", "product_id")

    @property
    def table(self) -> LiveTable:
        """Historical and live counts per user and product."""
        path = f"{self.workspace.folders.processed}/user_product_counts"

        def merge_counts(df: DataFrame) -> DataFrame:
            return _sum_by_key(
                repartition_by_row_count(df, df.count(), *self.KEY), self.KEY
            )

        return LiveTable(self.source.spark, path, merge_counts)

    def start(self) -> StreamingQuery:
        stream = feed.build_basket_events(self._lines(), ["order_id", "user_id"])
        zero = F.lit(0).cast("bigint")

        def load_historical_counts() -> DataFrame:
            return datasets.user_product_counts(self.source).select(
                *self.KEY,
                F.col("frequency").alias("history_count"),
                zero.alias("live_count"),
            )

        def compute_increments(events: DataFrame, _: int) -> DataFrame:
            # When a basket first reaches MIN_PRODUCTS, count all of its products.
            new_items = F.when(
                F.size("before") >= MIN_PRODUCTS, F.array_except("after", "before")
            )
            return (
                feed.get_baskets_with_new_items(events)
                .filter(F.size("after") >= MIN_PRODUCTS)
                .select(
                    "user_id",
                    F.explode(F.coalesce(new_items, "after")).alias("product_id"),
                )
                .groupBy(*self.KEY)
                .agg(zero.alias("history_count"), F.count("*").alias("live_count"))
            )

        self.table.start_from(load_historical_counts)
        return self.table.follow(stream, compute_increments, self.settings)

    def read(self) -> DataFrame:
        frequency = F.col("history_count") + F.col("live_count")
        return self.table.read().withColumns(
            {"frequency": frequency, "confidence": confidence(frequency)}
        )


class CartSuggestions(FeedJob):
    """Recommend products for every live cart, using the association rules loaded at job start."""

    @property
    def table(self) -> LiveTable:
        """One row per cart with its full list, so a newer list replaces the old even if empty."""
        return LiveTable(
            self.source.spark,
            f"{self.workspace.folders.recommendations}/carts",
            lambda df: get_first_per_group(df, ["order_id"], [F.desc("batch")]),
        )

    def start(self) -> StreamingQuery:
        stream = feed.track_updated_baskets(self._lines(), ["order_id"])
        offers = cart_offers(load_rules(self.workspace))

        def build_recommendations(carts: DataFrame, batch_number: int) -> DataFrame:
            entries = F.collect_list(F.struct("pos", "product_id", "lift")).alias(
                "entries"
            )
            recommendations = (
                rules_for_carts(offers, carts).groupBy("order_id").agg(entries)
            )
            updated_carts = carts.select("order_id", F.lit(batch_number).alias("batch"))
            return updated_carts.join(recommendations, "order_id", "left")

        return self.table.follow(stream, build_recommendations, self.settings)

    def read(self) -> DataFrame:
        return self.table.read().select("order_id", F.inline("entries"))


class DailyReportJob(FeedJob):
    """Base class for jobs that sum daily counts and write a row per day after each micro-batch."""

    NAME: str
    KEY: tuple[str, ...]

    @property
    def table(self) -> LiveTable:
        """The running counts."""
        path = f"{self.workspace.folders.processed}/{self.NAME}_counts"
        return LiveTable(self.source.spark, path, lambda df: _sum_by_key(df, self.KEY))

    def read(self) -> DataFrame:
        report = self.workspace.report(self.NAME)
        return report.read() if report.exists() else self._verdicts(self.table.read())

    @abstractmethod
    def _verdicts(self, counts: DataFrame) -> DataFrame:
        """Build one report row per day from the running counts."""

    def _follow(self, stream: DataFrame, transform: BatchTransform) -> StreamingQuery:
        report = self.workspace.report(self.NAME)

        def write_report() -> None:
            report.write(self._verdicts(self.table.read()))
            if not self.settings.keep_history:
                report.expire(before=report.latest() - self.settings.snapshot_every)

        return self.table.follow(
            stream, transform, self.settings, after_batch=write_report
        )


class DailyQuality(DailyReportJob):
    """Count each day's lines, missing values and range violations."""

    NAME = "daily_quality"
    KEY = ("order_day",)
    CHECKS = {
        "n_bad_hour": "order_hour_of_day",
        "n_bad_dow": "order_dow",
        "n_bad_reordered": "reordered",
    }

    def start(self) -> StreamingQuery:
        day = F.coalesce(
            F.col("ordered_at").cast("date").cast("string"), F.lit("unknown")
        )
        lines = self._lines().select(
            "line_id", day.alias("order_day"), *self.CHECKS.values()
        )

        def compute_quality_counts(batch_df: DataFrame, _: int) -> DataFrame:
            has_nulls = F.greatest(*(F.isnull(name) for name in self.CHECKS.values()))
            return batch_df.groupBy("order_day").agg(
                F.count("*").alias("n_lines"),
                *(
                    F.count_if(~in_range(name)).alias(check)
                    for check, name in self.CHECKS.items()
                ),
                F.count_if(has_nulls).alias("n_incomplete"),
            )

        return self._follow(feed.deduplicate_lines(lines), compute_quality_counts)

    def _verdicts(self, counts: DataFrame) -> DataFrame:
        has_violations = F.greatest(*self.CHECKS) > 0
        return counts.withColumn("status", F.when(has_violations, ERROR).otherwise(OK))


class DailyDrift(DailyReportJob):
    """Test each day's basket size distribution for drift against the historical baseline."""

    NAME = "daily_drift"
    KEY = ("order_date", "basket_size")

    def start(self) -> StreamingQuery:
        dated_lines = self._lines().withColumn(
            "order_date", F.col("ordered_at").cast("date")
        )
        stream = feed.build_basket_events(
            dated_lines.dropna(subset="order_date"), ["order_date", "order_id"]
        )

        def compute_histogram_deltas(events: DataFrame, _: int) -> DataFrame:
            # When a basket grows, decrement the count for its old size and increment the new one.
            delta_expr = F.stack(
                F.lit(2), F.size("before"), F.lit(-1), F.size("after"), F.lit(1)
            )
            updated_baskets = feed.get_baskets_with_new_items(events)
            deltas = updated_baskets.select(
                "order_date", delta_expr.alias("basket_size", "n_orders")
            )
            return _sum_by_key(
                deltas.filter(F.col("basket_size") >= MIN_PRODUCTS), self.KEY
            )

        return self._follow(stream, compute_histogram_deltas)

    def _verdicts(self, counts: DataFrame) -> DataFrame:
        return size_drift(self._baseline, counts, by=["order_date"])

    @cached_property
    def _baseline(self) -> DataFrame:
        return materialize(size_counts(datasets.clean_sizes(self.source)))


def _sum_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in df.columns if name not in key_cols)
    return df.groupBy(*key_cols).agg(*sum_exprs)
