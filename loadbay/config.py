"""Configuration for a staging run."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from loadbay.functions.comparison import Comparison

# Distributor types staged as CRM accounts, mapped to their CRM labels.
ACCOUNT_AGENT_TYPES = {
    "REP": "Independent Rep",
    "DIS": "Independent Rep",
    "PRT": "Parts Distributor",
    "SVC": "Factory Service",
    "OEM": "OEM",
}
# Distributor types whose personnel are staged as CRM contacts.
CONTACT_AGENT_TYPES = ("REP", "PRT", "SVC", "UPL")
# Warehouse names of the legacy and live order systems, mapped to their CRM codes.
SOURCE_CODES = {"Oracle107": "1", "OracleR12": "2"}

OTHER_SYSTEM = "0"
OLD_SYSTEM = "1"
LIVE_SYSTEM = "2"

# Key and label of a warehouse dimension's unknown member.
UNKNOWN_KEY = -1
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class RunConfig:
    """All settings that determine what a run stages. Jobs never read the system clock.

    Attributes:
        run_date: The logical date of the run.
        lookback_days: Include shipments loaded strictly after midnight this many days before
            ``run_date``. Lookback windows overlap to cover late-arriving rows and missed runs.
        closed_window: Also exclude shipments loaded after the end of ``run_date``, to reproduce
            a past run.
        comparison: Whether string comparison is exact or ignores case and trailing spaces.
        consistent_job_keys: Look up job addresses using the key format stored in the address
            table. By default, an address that contains a double quote does not resolve.
        strict_widths: Fail when a key exceeds its CRM column width. By default it is only reported.
        asset_account_id: The CRM account that owns every asset.
    """

    run_date: date
    lookback_days: int = 10
    closed_window: bool = False
    comparison: Comparison = Comparison.EXACT
    consistent_job_keys: bool = False
    strict_widths: bool = False
    account_agent_types: Mapping[str, str] = field(
        default_factory=ACCOUNT_AGENT_TYPES.copy
    )
    contact_agent_types: tuple[str, ...] = CONTACT_AGENT_TYPES
    source_codes: Mapping[str, str] = field(default_factory=SOURCE_CODES.copy)
    account_record_type: str = "RT_ACCOUNT"
    contact_record_type: str = "RT_CONTACT"
    asset_account_id: str = "ASSET_ACCOUNT"
    list_separator: str = ";"

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )

    @property
    def cutoff(self) -> date:
        """Lookback start date. Load timestamps must be strictly after midnight on this date."""
        return self.run_date - timedelta(days=self.lookback_days)

    def first_of(self, days: int) -> date:
        """Return the start date of a window of ``days`` days ending on the run date, inclusive."""
        return self.run_date - timedelta(days=days - 1)

    def as_it_ran_on(self, run_date: date) -> "RunConfig":
        """Return a config for ``run_date`` that excludes data loaded after that day."""
        return replace(self, run_date=run_date, closed_window=True)

    def covering(self, start_date: date, end_date: date) -> "RunConfig":
        """Return a config whose window covers every run from ``start_date`` to ``end_date``."""
        if end_date < start_date:
            raise ValueError(
                f"the range ends on {end_date}, before it starts on {start_date}"
            )
        lookback_days = self.lookback_days + (end_date - start_date).days
        return replace(self.as_it_ran_on(end_date), lookback_days=lookback_days)

    def days_earlier(self, days: int) -> "RunConfig":
        """Return a config that reproduces the run ``days`` days before this one."""
        return self.as_it_ran_on(self.run_date - timedelta(days=days))


# Default configuration for the built-in queries.
DEFAULT_RUN = RunConfig(run_date=date(2024, 6, 30))
