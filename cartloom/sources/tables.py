"""Reader for the directory of Parquet or CSV source tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartloom.config import SourceSettings
from cartloom.errors import MissingDataError, require_columns
from cartloom.sources import filesystem, schemas
from cartloom.sources.csv_files import read_csv
from cartloom.sources.schemas import Table

FORMATS = ("parquet", "csv")


class SourceTables:
    """Lazily loads source tables and validates them against their declared schemas."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        files: Mapping[str, str] | None = None,
        without_line_breaks: Collection[str] = (),
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(f"Unknown source format {file_format!r}; known: {FORMATS}")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format
        self.files = dict(files or {})
        self.without_line_breaks = without_line_breaks
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, settings: SourceSettings) -> SourceTables:
        """Create an instance from the source settings."""
        return cls(
            spark,
            settings.folder,
            settings.format,
            settings.files,
            settings.without_line_breaks,
        )

    def path(self, table: Table) -> str:
        """Return the file or directory path of a table."""
        return f"{self.folder}/{self.files.get(table.name, f'{table.name}.{self.file_format}')}"

    def as_delivered(self, table: Table) -> DataFrame:
        """Read a table with its raw columns, so that validation checks can detect missing ones."""
        path = self.path(table)
        if not filesystem.exists(self.spark, path):
            raise MissingDataError(f"Source table {table.name} is missing: {path}")
        if self.file_format == "csv":
            return read_csv(
                self.spark, path, table, table.name not in self.without_line_breaks
            )
        return self.spark.read.parquet(path)

    def read(self, table: Table) -> DataFrame:
        """Read a table cast to its declared schema; raise if a required column is missing."""
        if table.name not in self._opened:
            df = self.as_delivered(table)
            require_columns(df.columns, table.required, self.path(table))
            self._opened[table.name] = df.selectExpr(
                [
                    f"cast({name} as {data_type}) as {name}"
                    for name, data_type in table.columns.items()
                    if name in df.columns
                ]
            )
        return self._opened[table.name]

    def read_columns(self, table: Table, columns: Sequence[str]) -> DataFrame:
        """Read and cast a subset of a table's declared columns without requiring the others."""
        df = self.as_delivered(table)
        require_columns(df.columns, columns, self.path(table))
        return df.select([df[name].cast(table.columns[name]) for name in columns])

    def lines(self, split: str) -> DataFrame:
        """Read the order lines of the historical ('prior') or held-out ('train') split."""
        if split not in schemas.LINES_OF_SPLIT:
            raise ValueError(
                f"Split {split!r} has no lines; known: {list(schemas.LINES_OF_SPLIT)}"
            )
        return self.read(schemas.LINES_OF_SPLIT[split])

    @property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.read(schemas.ORDERS)

    @property
    def prior_lines(self) -> DataFrame:
        """One row per line item of a historical order."""
        return self.read(schemas.PRIOR_LINES)

    @property
    def train_lines(self) -> DataFrame:
        """One row per line item of a held-out order."""
        return self.read(schemas.TRAIN_LINES)

    @property
    def products(self) -> DataFrame:
        """The product catalog."""
        return self.read(schemas.PRODUCTS)

    @property
    def aisles(self) -> DataFrame:
        """Aisle names."""
        return self.read(schemas.AISLES)

    @property
    def departments(self) -> DataFrame:
        """Department names."""
        return self.read(schemas.DEPARTMENTS)

    @property
    def live_lines(self) -> DataFrame:
        """All lines received from the production feed so far, as a batch DataFrame."""
        return self.read(schemas.LIVE_LINES)

    @property
    def served_lists(self) -> DataFrame:
        """The ranked lists that external recommenders served to users."""
        return self.read(schemas.SERVED_LISTS)
