"""Business thresholds of settlement and reporting, in one place."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Thresholds of the settlement rules and sizes of the reports.

    Money is in VND.  Every comparison against a threshold is strict.
    """

    # A transfer above this amount needs strong authentication (tier 2).
    high_value: Decimal = Decimal("10000000")
    # A customer's daily volume above this needs tier 3.
    daily_limit: Decimal = Decimal("20000000")
    # Width of the volume bands; crossing into a higher band needs Biometric.
    band: Decimal = Decimal("10000000")
    # Rows kept per group by the failure leaderboard.
    top_k: int = 5
    # Violations shown per unique check and per format check in the audit log.
    unique_samples: int = 5
    format_samples: int = 3
    # Accounts that settlement folds together in one task; a larger connected set is cut into parts.
    cell_accounts: int = 100_000


DEFAULT_POLICY = Policy()
