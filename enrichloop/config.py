"""Parameters of the enrichment loop, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(delta: timedelta) -> int:
    """A duration in whole microseconds."""
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def epoch_micros(instant: datetime) -> int:
    """An aware instant as microseconds since the Unix epoch."""
    return micros(instant - datetime(1970, 1, 1, tzinfo=timezone.utc))


@dataclass(frozen=True)
class EnrichConfig:
    """What a deployment of the loop decides.

    seed_cutoff: the cache as it stood just before this instant seeds the loop.
    latency: how long a lookup takes in the deterministic replay.
    country_suffix: appended to an address to form the lookup query.
    cache_ttl: how long a filled cache entry serves (expiry jobs only).
    pending_max_wait: how long an event may stay parked before it expires.
    allowed_lateness: how far a record may lie behind the newest one of its stream
        and still be placed at its own time (streams with expiry only).
    state_partitions: partitions of streaming state (de-duplication, keyed
        state); None means the cluster's default parallelism. Fixed for the
        life of a checkpoint.
    """

    seed_cutoff: datetime = datetime(2026, 3, 1, tzinfo=timezone.utc)
    latency: timedelta = timedelta(hours=24)
    country_suffix: str = ",Germany"
    cache_ttl: timedelta = timedelta(days=7)
    pending_max_wait: timedelta = timedelta(hours=48)
    allowed_lateness: timedelta = timedelta(days=3)
    state_partitions: int | None = None

    @property
    def seed_cutoff_us(self) -> int:
        return epoch_micros(self.seed_cutoff)

    @property
    def latency_us(self) -> int:
        return micros(self.latency)

    @property
    def cache_ttl_us(self) -> int:
        return micros(self.cache_ttl)

    @property
    def pending_max_wait_us(self) -> int:
        return micros(self.pending_max_wait)

    @property
    def allowed_lateness_us(self) -> int:
        return micros(self.allowed_lateness)


DEFAULT = EnrichConfig()
