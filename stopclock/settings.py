"""Parameters that affect results. Jobs never read them from the system clock or environment."""

from dataclasses import dataclass

MAX_FEED_AGE_SECONDS = 300
POLL_INTERVAL_SECONDS = 60
ARCHIVE_RETENTION_DAYS = 90
DEFAULT_COLLECTOR = "default"


@dataclass(frozen=True)
class OnTimeWindow:
    """The inclusive range of delays that count as on time, in signed seconds."""

    early: int = -60
    late: int = 300

    def __post_init__(self) -> None:
        if self.early > self.late:
            raise ValueError(
                f"early threshold {self.early} is above late threshold {self.late}"
            )


DEFAULT_WINDOW = OnTimeWindow()


@dataclass(frozen=True)
class IngestSettings:
    """Settings for ingesting polls as facts. Timestamps are stored as local time in ``time_zone``.

    Snapshot IDs are assigned per ``collector``, so collectors that share a store need unique names.
    """

    window: OnTimeWindow = DEFAULT_WINDOW
    max_feed_age: int = MAX_FEED_AGE_SECONDS
    time_zone: str = "UTC"
    collector: str = DEFAULT_COLLECTOR


DEFAULT_INGEST = IngestSettings()
