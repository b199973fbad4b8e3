"""Run context and load specification.

A load is described by two frozen values: the :class:`RunContext` (when and by
whom a run happens, and which interval of source rows it reads) and the
:class:`LoadSpec` (which columns form the key, which are tracked for change
detection, how versions of one key are ordered).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Defaults for the audit columns when the caller does not name a job or actor.
DEFAULT_JOB_ID = "manual_run"
DEFAULT_ACTOR = "dbt"


def parse_bound(value: str | None, name: str) -> _dt.date:
    """Parse an interval bound as a date, failing before any Spark job starts."""
    if value is None or not str(value).strip():
        raise ValueError(f"{name} is empty; an incremental run needs both interval bounds")
    text = str(value).strip()
    try:
        return _dt.date.fromisoformat(text[:10])
    except ValueError as exc:
        raise ValueError(f"{name}={value!r} is not a date") from exc


@dataclass(frozen=True)
class RunContext:
    """Who runs a load, when, and over which interval.

    ``run_ts`` is captured once and injected as a literal, so every stamp of a
    run is identical however often the plan is evaluated.  Bounds are kept as
    the strings given (they are stored that way) and compared as dates.
    """

    run_ts: _dt.datetime
    interval_start: str | None = None
    interval_end: str | None = None
    job_id: str = DEFAULT_JOB_ID
    actor: str = DEFAULT_ACTOR

    def __post_init__(self) -> None:
        ts = self.run_ts
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=_dt.timezone.utc)
        object.__setattr__(self, "run_ts", ts.astimezone(_dt.timezone.utc))
        if self.job_id is None:
            object.__setattr__(self, "job_id", DEFAULT_JOB_ID)
        if self.actor is None:
            object.__setattr__(self, "actor", DEFAULT_ACTOR)

    def bounds(self) -> tuple[_dt.date, _dt.date]:
        """Both bounds as dates; raises ``ValueError`` if either is missing or malformed."""
        start = parse_bound(self.interval_start, "interval_start")
        end = parse_bound(self.interval_end, "interval_end")
        return start, end

    def validate(self, filtered: bool) -> None:
        """Reject a run whose interval filter cannot be evaluated."""
        if filtered:
            self.bounds()

    def with_run(self, **changes) -> "RunContext":
        return replace(self, **changes)


@dataclass(frozen=True)
class LoadSpec:
    """What a load keys on, tracks and orders by.

    key_cols
        Business key, hashed into ``tech_key_hash`` (order matters).
    data_cols
        Tracked payload, hashed into the internal data hash (order matters).
    extra_cols
        Carried along but not tracked: a change here alone causes no update.
    ts_cols
        Source stamps the interval filter reads; empty turns the filter off.
    order_by
        Version order within a batch, greatest first.  When set, a batch keeps
        one row per key; when empty, duplicate keys in a batch are an error.
    casts
        Column -> Spark type applied before hashing and storing.
    preserve
        Columns written on insert only; an update keeps the stored values.
    """

    key_cols: tuple[str, ...]
    data_cols: tuple[str, ...]
    extra_cols: tuple[str, ...] = ()
    ts_cols: tuple[str, ...] = ("modified_ts", "created_ts")
    order_by: tuple[str, ...] = ("modified_ts", "created_ts", "file_name")
    casts: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    preserve: tuple[str, ...] = ("created_ts", "created_by")

    def __post_init__(self) -> None:
        for name in ("key_cols", "data_cols", "extra_cols", "ts_cols", "order_by", "preserve"):
            value = getattr(self, name)
            if isinstance(value, str):
                value = (value,)
            object.__setattr__(self, name, tuple(value))
        casts = self.casts
        if isinstance(casts, dict):
            casts = tuple(casts.items())
        object.__setattr__(self, "casts", tuple(casts))
        if not self.key_cols:
            raise ValueError("a load needs at least one key column")

    @property
    def business_cols(self) -> tuple[str, ...]:
        """Key, tracked and carried columns in output order, without repeats."""
        seen: list[str] = []
        for c in (*self.key_cols, *self.data_cols, *self.extra_cols):
            if c not in seen:
                seen.append(c)
        return tuple(seen)

    def with_columns(self, **changes) -> "LoadSpec":
        return replace(self, **changes)
