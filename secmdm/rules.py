"""Business constants of the security-master pipeline, gathered in one frozen object.

Every operator takes a ``Rules`` argument so that a caller can move the reporting calendar,
the incident window or the ticker rule without touching code.  The defaults describe the
2025 incident the pipeline was built to measure.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Rules:
    # Reporting calendar, both ends included.
    calendar_start: date = date(2025, 5, 1)
    calendar_end: date = date(2025, 11, 6)
    # Vendor ticker format change: from this instant Bloomberg EMEA ADR tickers need a suffix.
    ticker_change: str = "2025-08-19T00:00:00Z"
    # Exchange suffixes accepted after a space or a dot (the data also carries NA and PA).
    ticker_suffixes: tuple[str, ...] = ("LN", "GR", "HK")
    # Sector taxonomy change date: phase averages split before and from this day.
    sector_cutoff: date = date(2025, 8, 25)
    # Identifier incident window, both ends included.
    incident_start: date = date(2025, 8, 20)
    incident_end: date = date(2025, 9, 12)
    # Day of the matching-rule fix.
    fix_date: date = date(2025, 9, 5)
    # KPI lookback, counted in days including the latest date.
    kpi_days: int = 30
    # Error codes cited in change-log notes: MDM, three capital letters, four digits.
    error_code_pattern: str = r"(MDM-[A-Z]{3}-[0-9]{4})"
    # Moody's spellings, folded to lower case, that the master feed relabels as bloomberg.
    moodys_spellings: tuple[str, ...] = ("moodys", "moody's", "moody’s")
    # Vendor preference when golden-record candidates tie on frequency.
    vendor_priority: tuple[str, ...] = ("bloomberg", "factset")


DEFAULT_RULES = Rules()
