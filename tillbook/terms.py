"""Business constants for the ledger and the terms of the interest offer."""

from dataclasses import dataclass

# Transaction types in the feed. Matching is case- and whitespace-sensitive.
DEPOSIT = "DEPOSIT"
TRANSFER_IN = "TRANSFER_IN"
WITHDRAWAL = "WITHDRAWAL"
TRANSFER_OUT = "TRANSFER_OUT"
INFLOW_TYPES = (DEPOSIT, TRANSFER_IN)
OUTFLOW_TYPES = (WITHDRAWAL, TRANSFER_OUT)

# A balance is considered unmoved after this many hours without an outflow.
UNMOVED_HOURS = 24


@dataclass(frozen=True)
class InterestTerms:
    """Unmoved balances strictly above ``minimum_balance`` earn the published daily rate.

    ``default_rate`` applies on days with no published rate.
    """

    minimum_balance: float = 100.0
    default_rate: float = 0.001


STANDARD_TERMS = InterestTerms()


@dataclass(frozen=True)
class Cutoff:
    """A day is final once ``support`` consecutive log entries are ``grace_minutes`` past it."""

    grace_minutes: int = 15
    support: int = 5


STANDARD_CUTOFF = Cutoff()
