"""Run parameters of the billing report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

DEFAULT_CYCLES: tuple[int, ...] = (4, 5, 6)
DEFAULT_BILLING_DATE = dt.date(2024, 9, 1)
ALL_CYCLES: tuple[int, ...] = tuple(range(1, 10))

# Rate-code prefixes that mark a sewer or a water service, compared without regard to case.
SEWER_PREFIXES: tuple[str, ...] = ("SB", "SF", "SW")
WATER_PREFIXES: tuple[str, ...] = ("WA", "WB", "WF")

# Usage billed to an account whose own metered or winter usage is zero, in corrected mode.
DEFAULT_ZERO_USAGE = 5


def parse_date(text: str) -> dt.date:
    """A date written as 2024-09-01 or, month first as billing staff write it, 09/01/2024."""
    text = text.strip()
    if "/" in text:
        return dt.datetime.strptime(text, "%m/%d/%Y").date()
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class ReportParams:
    """Parameters of one report run.

    cycles: billing cycles whose active accounts are reported and linked.
    billing_date: date of the bill; its calendar year is the billing year.
    zero_usage: value that replaces a zero own usage in corrected billing.
    match_on: how two service rows are matched by address: "addr_key" (the case-blind street line) or
        "norm_key" (the normalized address, which reconciles spellings of one street).
    per_cycle: when true, rows only ever match within one billing cycle, as if the report had been
        run for each cycle on its own.
    normalized_keys: carry each service row's normalized address key even when matching on addr_key.
    """

    cycles: tuple[int, ...] = DEFAULT_CYCLES
    billing_date: dt.date = DEFAULT_BILLING_DATE
    zero_usage: int = DEFAULT_ZERO_USAGE
    match_on: str = "addr_key"
    per_cycle: bool = False
    normalized_keys: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "cycles", tuple(int(c) for c in self.cycles))
        if isinstance(self.billing_date, str):
            object.__setattr__(self, "billing_date", parse_date(self.billing_date))
        if self.match_on not in ("addr_key", "norm_key"):
            raise ValueError(f"match_on must be addr_key or norm_key, not {self.match_on!r}")

    @property
    def billing_year(self) -> int:
        return self.billing_date.year

    @property
    def year_start(self) -> dt.date:
        return dt.date(self.billing_year, 1, 1)

    @property
    def year_end(self) -> dt.date:
        """First day after the billing year, for half-open date ranges."""
        return dt.date(self.billing_year + 1, 1, 1)

    def address_keys(self) -> list[str]:
        """Columns on which two service rows match by address."""
        return (["cycle"] if self.per_cycle else []) + [self.match_on]

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)

    def run_key(self) -> str:
        """Stable text naming this parameter set, used to replace an earlier run's output.

        The order of the cycles and repeats among them change no result, so they change no key.
        """
        cycles = "-".join(str(c) for c in sorted(set(self.cycles)))
        return (f"cycles={cycles};date={self.billing_date.isoformat()};match={self.match_on};"
                f"zero_usage={self.zero_usage}")
