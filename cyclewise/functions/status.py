"""Column expressions over the equipment status word.

All of them are native Spark expressions, so they run inside whole-stage code generation.
``raw`` is the status as the controller sent it (a double that may be null or NaN);
``value`` is the integer status (``status_int(raw)``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclewise.config import (
    COMPLETE_STATUSES,
    INVALID_VALUE,
    NO_STATES,
    NO_STATUS,
    PHASE_LABEL_PREFIX,
    PHASE_MASKS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_int(raw: Column | str) -> Column:
    """Status truncated toward zero (3.7 -> 3, -1 stays -1); null for null and NaN."""
    raw = _col(raw)
    return F.when(raw.isNull() | F.isnan(raw), F.lit(None).cast("long")).otherwise(
        raw.try_cast("long")
    )


def low_bits(value: Column | str) -> Column:
    """The six phase bits of an integer status, two's complement (-1 gives 63, 64 gives 0)."""
    return _col(value).bitwiseAND(63)


def has_mask(value: Column | str, mask: int) -> Column:
    """True when the integer status has ``mask`` set; false (never null) for a null status."""
    return F.coalesce(_col(value).bitwiseAND(mask) != 0, F.lit(False))


def current_state(raw: Column | str) -> Column:
    """Label of the highest set bit among the six low bits of the status word.

    NaN gives ``invalid_value``; null or no low bit gives ``no_status``.
    """
    raw = _col(raw)
    bits = low_bits(status_int(raw))
    expr = F.when(F.isnan(raw), F.lit(INVALID_VALUE)).when(
        raw.isNull() | (bits == 0), F.lit(NO_STATUS)
    )
    for k in range(len(PHASE_MASKS), 0, -1):
        expr = expr.when(bits.bitwiseAND(PHASE_MASKS[k - 1]) != 0, F.lit(f"{PHASE_LABEL_PREFIX}{k}"))
    return expr


def state_history(raw: Column | str) -> Column:
    """Labels of every set low bit, ascending, joined by one space.

    NaN gives ``invalid_value``; null or no low bit gives ``no_states``.
    """
    raw = _col(raw)
    bits = low_bits(status_int(raw))
    labels = [
        F.when(bits.bitwiseAND(mask) != 0, F.lit(f"{PHASE_LABEL_PREFIX}{k}"))
        for k, mask in enumerate(PHASE_MASKS, start=1)
    ]
    return (
        F.when(F.isnan(raw), F.lit(INVALID_VALUE))
        .when(raw.isNull() | (bits == 0), F.lit(NO_STATES))
        .otherwise(F.concat_ws(" ", *labels))
    )


def state_count(raw: Column | str) -> Column:
    """Number of labels in ``state_history``: 0 for no_states and invalid_value."""
    raw = _col(raw)
    bits = low_bits(status_int(raw))
    return F.when(raw.isNull() | F.isnan(raw), F.lit(0)).otherwise(F.bit_count(bits).cast("int"))


def is_complete_status(value: Column | str) -> Column:
    """1 when the integer status is exactly a finished cycle (59 or 63), else 0.

    High bits are not masked, so 127 or 191 give 0; a null status gives 0.
    """
    return F.coalesce(_col(value).isin(*COMPLETE_STATUSES).cast("int"), F.lit(0))


def last_phase_reached(milestones: list[Column]) -> Column:
    """Largest k (1-based) whose milestone timestamp is not null, 0 when all are null."""
    expr = F.lit(0)
    for k, m in enumerate(milestones, start=1):
        expr = F.when(m.isNotNull(), F.lit(k)).otherwise(expr)
    return expr
