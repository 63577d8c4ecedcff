"""User-configurable job settings, validated before a job starts."""

from dataclasses import dataclass
from enum import Enum


@dataclass(frozen=True)
class AlertRule:
    """Alert when ``threshold`` (N) arrivals are over 30 and at most 30 + ``band_minutes`` (D) minutes off schedule."""

    band_minutes: int
    threshold: int

    def __post_init__(self) -> None:
        if self.band_minutes < 0:
            raise ValueError(f"the band D cannot be negative, got {self.band_minutes}")
        if self.threshold < 0:
            raise ValueError(
                f"the threshold N cannot be negative, got {self.threshold}"
            )


DEFAULT_ALERT_RULE = AlertRule(band_minutes=60, threshold=2)


class DeliveryMode(Enum):
    """Output mode for each batch of daily statistics: changed rows or a full snapshot."""

    CHANGES = "A"
    SNAPSHOT = "C"


class WriteMode(Enum):
    """How a write handles existing rows in the serving table."""

    UPSERT = "upsert"
    OVERWRITE = "overwrite"
    APPEND = "append"
