"""Run configuration: the as-of time, account IDs and limits."""

import tomllib
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from pathlib import Path


class SettingsError(ValueError):
    """Raised when the settings are incomplete or invalid."""


@dataclass(frozen=True)
class FloodCheck:
    """A rate limit: a user floods a group by sending `limit` messages within one tumbling window of `seconds`."""

    limit: int
    seconds: int

    def __post_init__(self) -> None:
        if self.limit < 1 or self.seconds < 1:
            raise SettingsError(
                f"a flood check needs a positive limit and length: {self}"
            )

    @property
    def first_rejected(self) -> int:
        """The 1-based position of the first rejected message in a window. The first message is always accepted."""
        return max(self.limit, 2)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    as_of: the reporting time, as a naive UTC datetime; normally when the tables were exported.
    warehouse: directory of the stored tables. If unset, each run gets a new directory on shared storage.
    clock_quorum: number of distinct senders that must have events at or after a timestamp before the live service or
        ingest stream advances its event-time clock to it. They must also be a majority of senders in a span of the feeds.
    files_per_batch: maximum number of input files per micro-batch; defaults to all available files.
    poll_seconds: polling interval that keeps streams and timers running; by default they stop once caught up.
    """

    as_of: datetime = datetime(2024, 1, 31)
    warehouse: str | None = None
    bot_id: int = 900001
    owner_id: int = 100001
    operator_ids: tuple[int, ...] = (100001, 100002, 100003)
    flood_checks: tuple[FloodCheck, ...] = (FloodCheck(5, 10), FloodCheck(20, 300))
    retention_months: int = 1
    clock_quorum: int = 7
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.as_of, datetime) or self.as_of.tzinfo is not None:
            raise SettingsError(
                f"as_of must be a date and time in UTC without a zone: {self.as_of!r}"
            )
        if min(self.retention_months, self.clock_quorum) < 1:
            raise SettingsError("retention_months and clock_quorum must be at least 1")

    @property
    def is_one_batch(self) -> bool:
        """Whether streams process all input in a single micro-batch and then stop, so there is no more data to wait for."""
        return not (self.files_per_batch or self.poll_seconds)


DEFAULT_SETTINGS = Settings()

REQUIRED_FILE_KEYS = ("data_dir", "warehouse", "as_of")


def load_settings(path: str) -> tuple[str, Settings]:
    """Load a TOML settings file and return the input directory and the run's settings."""
    try:
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read the settings: {error}") from error
    if missing := [name for name in REQUIRED_FILE_KEYS if not config.get(name)]:
        raise SettingsError(f"missing settings: {', '.join(missing)}")
    data_dir = config.pop("data_dir")
    if unknown := sorted(config.keys() - {field.name for field in fields(Settings)}):
        raise SettingsError(f"unknown settings: {', '.join(unknown)}")

    if getattr(config["as_of"], "tzinfo", None):
        config["as_of"] = config["as_of"].astimezone(UTC).replace(tzinfo=None)
    if "operator_ids" in config:
        config["operator_ids"] = tuple(config["operator_ids"])
    if "flood_checks" in config:
        try:
            config["flood_checks"] = tuple(
                FloodCheck(**check) for check in config["flood_checks"]
            )
        except TypeError as error:
            raise SettingsError(
                "each flood check needs the whole numbers limit and seconds"
            ) from error
    return data_dir, Settings(**config)
