"""Job configuration: inputs, outputs and run settings."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from pathlib import Path

from freightlens.plans.reports import REPORTS
from freightlens.shipments.quality import SHIPMENT_CHECKS, QualityChecks
from freightlens.tables import EXPORT_TIME


@dataclass(frozen=True)
class StreamSettings:
    """Source and runtime settings for the streaming monitor.

    ``source`` is a Spark streaming format such as "kafka" or "json", configured by ``options``; if
    unset, the ``status_messages`` table is streamed. ``every`` is the trigger interval; if unset,
    the monitor processes the available data and stops. ``baselines`` is the path to a Parquet
    table of service baselines that override those in the operating rules.
    """

    source: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    every: str | None = None
    echo_alerts: bool = False
    baselines: str | None = None


@dataclass(frozen=True)
class JobConfig:
    """Settings for a job run.

    The analysis modes require ``shipments_csv``, a directory of CSV files, and write
    ``extra_reports`` in addition to their default reports. If no field contains a line break,
    disabling ``multi_line_csv`` lets Spark split a large file across tasks.
    """

    tables_dir: str
    output_dir: str
    shipments_csv: str | None = None
    as_of: datetime = EXPORT_TIME
    extra_reports: Sequence[str] = ()
    quality: QualityChecks = SHIPMENT_CHECKS
    stream: StreamSettings = field(default_factory=StreamSettings)
    multi_line_csv: bool = True

    def __post_init__(self) -> None:
        if not isinstance(self.as_of, datetime) or self.as_of.tzinfo is None:
            raise ValueError(
                "as_of must be a time with a zone, like 2025-03-03T00:00:00Z"
            )
        if unknown := [name for name in self.extra_reports if name not in REPORTS]:
            raise ValueError(
                f"Unknown reports {unknown}; choose from {', '.join(REPORTS)}"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> "JobConfig":
        """Load settings from a TOML file. Its ``quality`` table overrides the default checks."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        quality = replace(SHIPMENT_CHECKS, **settings.pop("quality", {}))
        stream = StreamSettings(**settings.pop("stream", {}))
        return cls(**settings, quality=quality, stream=stream)
