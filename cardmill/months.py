"""Parsing and arithmetic for the calendar months that a job processes.

Tables label months with yyyyMM strings. Jobs use the integer index `year * 12 + month - 1`, in a
column called `month`, so that consecutive months differ by one.
"""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from dataclasses import dataclass

_MONTH_LABEL_PATTERN = re.compile("[0-9]{4}(0[1-9]|1[0-2])")


def to_index(label: str) -> int:
    """Convert a yyyyMM label to a month index. Raises `ValueError` if the label is malformed."""
    if not _MONTH_LABEL_PATTERN.fullmatch(label):
        raise ValueError(f"{label!r} is not a month of the form yyyyMM")
    return int(label[:4]) * 12 + int(label[4:]) - 1


def to_label(index: int) -> str:
    """Convert a month index to its yyyyMM label."""
    return f"{index // 12:04d}{index % 12 + 1:02d}"


def format_month_end(index: int) -> str:
    """Format the last day of the month as yyyyMMdd."""
    _, n_days = calendar.monthrange(index // 12, index % 12 + 1)
    return f"{to_label(index)}{n_days}"


@dataclass(frozen=True)
class Months:
    """A set of months in ascending order; it may have gaps."""

    indices: tuple[int, ...]

    @classmethod
    def of(cls, spec: MonthSpec) -> Months:
        """Parse '202406', '202301-202312', '202301,202303-202305' or a list of months and ranges."""
        if isinstance(spec, Months):
            return spec
        indices: set[int] = set()
        for part in spec.split(",") if isinstance(spec, str) else spec:
            bounds = [to_index(label) for label in part.split("-", 1)]
            if bounds[0] > bounds[-1]:
                raise ValueError(f"The month range {part!r} ends before it starts")
            indices.update(range(bounds[0], bounds[-1] + 1))
        return cls(tuple(sorted(indices)))

    @property
    def labels(self) -> list[str]:
        return [to_label(index) for index in self.indices]

    @property
    def is_range(self) -> bool:
        """Whether the months form a non-empty, contiguous range."""
        return bool(self.indices) and self.indices[-1] - self.indices[0] + 1 == len(
            self.indices
        )

    def __len__(self) -> int:
        return len(self.indices)

    def widened(self, before: int = 0, after: int = 0) -> Months:
        """Return these months plus the given number of months before and after each one."""
        offsets = range(-before, after + 1)
        return Months(
            tuple(
                sorted({index + offset for index in self.indices for offset in offsets})
            )
        )


MonthSpec = Months | str | Iterable[str]
