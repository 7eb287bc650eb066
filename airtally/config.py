"""Business settings shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Placeholder for a cell or counterparty that the network did not report.
UNKNOWN = "inconnu"

# Numbering plan: maps each dialling prefix to the number of digits that follow it.
HOME_PREFIXES = {"2126": 8, "2127": 8}
FOREIGN_PREFIXES = {
    "1": 10,
    "7": 10,
    "33": 9,
    "34": 9,
    "39": 10,
    "44": 10,
    "49": 11,
    "81": 10,
    "966": 9,
    "971": 9,
}

# Radio standards that some switches report instead of a network generation.
TECHNOLOGY_ALIASES = {"UMTS": "3G", "LTE": "4G", "NR": "5G"}

# Default dataset dates: the historical date range and the start date of the streaming feeds.
HISTORY_START = date(2023, 10, 1)
HISTORY_END = date(2024, 1, 2)
FEED_START = date(2024, 1, 3)


@dataclass(frozen=True)
class NetworkRules:
    """Operator-specific network settings used by mediation."""

    home_country_code: str = "212"
    home_prefixes: Mapping[str, int] = field(default_factory=HOME_PREFIXES.copy)
    foreign_prefixes: Mapping[str, int] = field(default_factory=FOREIGN_PREFIXES.copy)
    technology_aliases: Mapping[str, str] = field(
        default_factory=TECHNOLOGY_ALIASES.copy
    )
    default_technology: str = "4G"


DEFAULT_RULES = NetworkRules()
