"""Tunable constants of the cycle model, gathered in one frozen object.

The defaults describe the production lines this package was written for. Every job takes a
``CycleConfig`` so a plant with other thresholds or other status bits can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass

# Bit masks of the 6-bit equipment status word, lowest bit first:
# start side A, end side A, automatic flip, start side B, end side B, end of process.
PHASE_MASKS = (1, 2, 4, 8, 16, 32)
# Short names of the milestones those bits stand for, in the same order.
PHASE_NAMES = ("sa", "ea", "fl", "sb", "eb", "ep")
# Label of bit k (1-based) in the decoded current state and state history.
PHASE_LABEL_PREFIX = "start_phase_"
# Decoder outputs for a status without any low bit, and for a value that is not a number.
NO_STATUS = "no_status"
NO_STATES = "no_states"
INVALID_VALUE = "invalid_value"
# Description of a product missing from the catalog: in combined rows and in process rows.
COMBINED_MISSING_DESCRIPTION = ""
PROCESS_MISSING_DESCRIPTION = "NO DESCRIPTION"
# Status words of a finished cycle: automatic flip (63) and manual flip (59).
COMPLETE_STATUSES = (59, 63)


@dataclass(frozen=True)
class CycleConfig:
    """Parameters of cycle cutting, correlation and KPIs.

    tail_minutes: length of the open window after a line's latest request.
    overlong_minutes: a cycle whose total time is strictly above this is flagged discarded.
    interrupted_mask: bits that prove a cycle reached end of side B or end of process.
    bucket_seconds: width of the time buckets that split one line's timeline into
        independent partitions, so a single busy line never lands in one task.
    """

    tail_minutes: int = 10
    overlong_minutes: int = 30
    interrupted_mask: int = 48
    bucket_seconds: int = 3600


DEFAULT = CycleConfig()
