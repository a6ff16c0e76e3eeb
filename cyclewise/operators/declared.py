"""Conform text records to a declared schema, and give every rejected record with all its reasons.

The rules of a feed are data: which column is read under which name, its type, a default, and
whether it must be there. They are compiled into column expressions, so a load stays one pass in
the scan and a record that does not fit never stops it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.sources.feeds import REQUESTS_SCHEMA, SCANS_SCHEMA

REASONS = "reasons"
# A date and a time of day, with up to six digits of a second's fraction.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


@dataclass(frozen=True)
class Rule:
    """How one column of the result is read.

    ``type`` is an SQL type; other texts than ``shape`` don't count as a value of it. ``label``
    names the column in reasons: ``bad_<label>`` for text that is no value of the type,
    ``null_<label>`` for a missing value that is ``required``.
    """

    name: str
    type: str
    source: str | None = None
    label: str | None = None
    required: bool = False
    default: object = None
    shape: str | None = None

    def raw(self) -> Column:
        given = F.col(self.source or self.name)
        return given if self.default is None else F.coalesce(given, F.lit(self.default).cast("string"))

    def value(self) -> Column:
        value = self.raw().try_cast(self.type)
        return value if self.shape is None else F.when(self.raw().cast("string").rlike(self.shape), value)

    def faults(self) -> list[Column]:
        label = self.label or self.name
        bad = F.when(self.raw().isNotNull() & self.value().isNull(), F.lit(f"bad_{label}"))
        return [bad, *([F.when(self.raw().isNull(), F.lit(f"null_{label}"))] if self.required else [])]


def _rules(schema, time: str) -> list[Rule]:
    special = {
        time: Rule(time, "timestamp_ntz", label="time", required=True, shape=TIME_TEXT),
        "line_id": Rule("line_id", "string", label="line", required=True),
    }
    return [special.get(f.name, Rule(f.name, f.dataType.simpleString())) for f in schema.fields]


REQUEST_RULES = _rules(REQUESTS_SCHEMA, "code_timestamp")
SCAN_RULES = _rules(SCANS_SCHEMA, "scanner_timestamp")


def conform_declared(records: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split records into those that fit, as the rules declare them, and the others as received.

    The others have all their reasons in ``reasons``, in alphabetical order, joined by one space.
    """
    reasons = F.array_compact(F.array(*[fault for rule in rules for fault in rule.faults()]))
    judged = records.withColumn(REASONS, F.array_join(F.sort_array(reasons), " "))
    accepted = judged.where(F.col(REASONS) == "").select(*[rule.value().alias(rule.name) for rule in rules])
    return accepted, judged.where(F.col(REASONS) != "")
