"""Firm-level billing configuration."""

from collections.abc import Sequence
from dataclasses import dataclass

from leasetally.functions.labels import DOMESTIC_REGIONS
from leasetally.functions.periods import CUTOFF_DAYS
from leasetally.operators.reports import DEFAULT_MEMO


@dataclass(frozen=True)
class Terms:
    """Billing settings: the invoice line memo, the domestic regions, and the cutoff for billing the current month."""

    memo: str = DEFAULT_MEMO
    domestic_regions: Sequence[str] = DOMESTIC_REGIONS
    cutoff_days: int = CUTOFF_DAYS


DEFAULT_TERMS = Terms()
