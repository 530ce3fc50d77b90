"""Snapshot date sets for history builds."""

from __future__ import annotations

import calendar
from datetime import date, timedelta


def _month_end(y: int, m: int) -> date:
    return date(y, m, calendar.monthrange(y, m)[1])


# How the history's tables name the ways of choosing dates by the calendar.
MODES = {"semanal": "weekly", "mensal": "monthly", "fim_de_mes": "month_end", "trimestral": "quarterly"}


def history_dates(mode: str = "month_end", start: str | date = "2023-01-01", end: str | date = "2025-12-31",
                  dates: list[str | date] | None = None) -> list[date]:
    """Snapshot dates between ``start`` and ``end`` (inclusive).

    ``mode`` is ``explicit`` (use ``dates``, also outside the range), ``weekly``
    (Mondays), ``monthly`` (first day of each month), ``month_end`` (last day of
    each month) or ``quarterly`` (last day of each quarter).
    """
    if mode == "explicit":
        if not dates:
            raise ValueError("explicit mode needs dates")
        return sorted({date.fromisoformat(d) if isinstance(d, str) else d for d in dates})
    lo = date.fromisoformat(start) if isinstance(start, str) else start
    hi = date.fromisoformat(end) if isinstance(end, str) else end
    out: list[date] = []
    if mode == "weekly":
        d = lo + timedelta(days=-lo.weekday() % 7)
        while d <= hi:
            out.append(d)
            d += timedelta(days=7)
        return out
    y, m = lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        if mode == "monthly":
            d = date(y, m, 1)
        elif mode == "month_end":
            d = _month_end(y, m)
        elif mode == "quarterly":
            d = _month_end(y, m) if m % 3 == 0 else None
        else:
            raise ValueError(f"unknown date mode {mode!r}")
        if d is not None and lo <= d <= hi:
            out.append(d)
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


# The published history covers the month ends of 2023 to 2025.
DEFAULT_HISTORY = ("month_end", "2023-01-01", "2025-12-31")


def default_dates() -> list[date]:
    return history_dates(*DEFAULT_HISTORY)
