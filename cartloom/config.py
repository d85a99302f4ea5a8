"""Job paths and parameters, their defaults, and the TOML configuration loader."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field, fields
from typing import get_type_hints

DEFAULT_SEED = 42
DEFAULT_TOP_K = 10


@dataclass(frozen=True)
class SourceSettings:
    """Source table locations. ``files`` overrides the default ``<table>.<format>`` file names.

    List tables with no multiline values in ``without_line_breaks`` to read large CSVs in parallel.
    """

    folder: str
    format: str = "parquet"
    files: dict[str, str] = field(default_factory=dict)
    without_line_breaks: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class OutputPaths:
    """Output directories for the jobs."""

    processed: str
    models: str
    reports: str
    recommendations: str

    @classmethod
    def under(cls, root: str) -> OutputPaths:
        """Build the four output paths as subdirectories of ``root``."""
        return cls(
            *(f"{root.rstrip('/')}/{path_field.name}" for path_field in fields(cls))
        )


@dataclass(frozen=True)
class CleaningSettings:
    """Minimum basket size, rule mining sample settings, and the label for a null order interval."""

    min_products: int = 2
    sample_orders: int = 200_000
    seed: int = DEFAULT_SEED
    null_label: str | None = None


@dataclass(frozen=True)
class RuleSettings:
    """Association rule thresholds. A ``max_length`` of None or 0 means no limit."""

    min_support: float = 0.01
    min_confidence: float = 0.3
    min_lift: float = 1.2
    max_length: int | None = 3

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1:
            raise ValueError(
                f"min_support must be above 0 and at most 1, not {self.min_support}"
            )


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for implicit-feedback ALS. Confidence is 1 + alpha * frequency."""

    factors: int = 50
    iterations: int = 20
    regularization: float = 0.01
    alpha: float = 40.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SplitSettings:
    """Backtest holdout: each user's last order, or a random fraction of user-product pairs."""

    method: str = "temporal"
    test_share: float = 0.2
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.method not in ("temporal", "random") or not 0 < self.test_share < 1:
            raise ValueError(
                "A split is 'temporal' or 'random', with a share between 0 and 1"
            )


@dataclass(frozen=True)
class EvaluationSettings:
    """Top-k cutoffs, acceptance rate, user sample size (0 for all) and recommendations per list."""

    cutoffs: tuple[int, ...] = (5, 10)
    acceptance_rate: float = 0.10
    sample_users: int = 0
    seed: int = DEFAULT_SEED
    list_length: int = DEFAULT_TOP_K

    def __post_init__(self) -> None:
        object.__setattr__(self, "cutoffs", tuple(self.cutoffs))


@dataclass(frozen=True)
class MonitorSettings:
    """Whether to monitor a production feed. Without one, the history is compared against itself."""

    use_feed: bool = True


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, state and compaction settings for streaming jobs.

    Without an ``interval``, such as '1 minute', a stream processes the available data and stops.
    ``state_partitions`` is fixed when a stream first starts, so size it for future state growth; 0
    uses the session setting. Changes are compacted every ``snapshot_every`` batches. Unless
    ``keep_history`` is set, a running stream then deletes data that it wrote itself and that its
    previous snapshot had already superseded.
    """

    interval: str | None = None
    files_per_batch: int = 1_000
    snapshot_every: int = 100
    state_partitions: int = 0
    keep_history: bool = False

    @property
    def trigger(self) -> dict[str, str | bool]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


@dataclass(frozen=True)
class Config:
    """Full pipeline configuration. Each field maps to one section of the TOML file."""

    source: SourceSettings
    folders: OutputPaths
    cleaning: CleaningSettings = CleaningSettings()
    rules: RuleSettings = RuleSettings()
    als: FactorSettings = FactorSettings()
    split: SplitSettings = SplitSettings()
    evaluation: EvaluationSettings = EvaluationSettings()
    monitor: MonitorSettings = MonitorSettings()
    streams: StreamSettings = StreamSettings()


def load_config(path: str) -> Config:
    """Load a TOML configuration, rejecting unknown sections and keys to catch typos."""
    with open(path, "rb") as file:
        raw_config = tomllib.load(file)
    sections = get_type_hints(Config)
    unknown = sorted(set(raw_config) - set(sections))
    if unknown:
        raise ValueError(
            f"{path} has unknown sections {unknown}; known: {list(sections)}"
        )
    try:
        return Config(
            **{name: sections[name](**values) for name, values in raw_config.items()}
        )
    except TypeError as error:
        raise ValueError(f"{path} is not a valid configuration: {error}") from error
