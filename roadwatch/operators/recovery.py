"""Repairing quarantined violation records that are merely written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.schema import VALID_VIOLATION_TYPES

_SPACE = r"[\s\p{Z}]*"
_TIME = r"[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.\d+)?"
#: Date layouts accepted, with the group numbers of year, month and day.
DATE_LAYOUTS = (
    (r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3)),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 2, 1)),
)


def _letters(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[^\p{L}]", ""))


def repaired_type(column: str = "ViolationType") -> Column:
    """The valid name with the same letters in the same order, else the text as it is."""
    names = F.create_map(*(part for name in VALID_VIOLATION_TYPES for part in (_letters(F.lit(name)), F.lit(name))))
    return F.coalesce(F.try_element_at(names, _letters(F.col(column))), F.col(column))


def repaired_time(column: str = "Timestamp") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` for the accepted layouts, else the text as it is."""
    text = F.col(column)
    for date, ymd in DATE_LAYOUTS:
        pattern = f"^{_SPACE}{date}{_TIME}{_SPACE}$"
        part = lambda group: F.lpad(F.regexp_extract(column, pattern, group), 2, "0")
        written = F.concat(
            F.regexp_extract(column, pattern, ymd[0]), F.lit("-"), F.concat_ws("-", part(ymd[1]), part(ymd[2])),
            F.lit(" "), F.concat_ws(":", part(4), part(5), part(6)),
        )
        text = F.when(F.col(column).rlike(pattern), written).otherwise(text)
    return text


def repair_records(rejects: DataFrame) -> DataFrame:
    """``rejects`` with type and time rewritten where only their spelling was wrong."""
    return rejects.withColumns({"ViolationType": repaired_type(), "Timestamp": repaired_time()})
