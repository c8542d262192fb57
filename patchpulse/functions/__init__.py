"""Column expressions used by the jobs: comment parsing, times and names."""

from patchpulse.functions import names, text, times
from patchpulse.functions.times import DEFAULT_AS_OF, DEFAULT_RANGE_HOURS, DEFAULT_RANGES, ReportWindow, range_label

__all__ = [
    "DEFAULT_AS_OF",
    "DEFAULT_RANGE_HOURS",
    "DEFAULT_RANGES",
    "ReportWindow",
    "names",
    "range_label",
    "text",
    "times",
]
