"""Phone number validation and parsing based on the numbering plan."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr

from airtally.config import DEFAULT_RULES, NetworkRules


def _prefix_pattern(prefixes: Mapping[str, int]) -> str:
    """Build a regex that matches a prefix only when followed by exactly the expected number of ASCII digits."""
    alternatives = (
        rf"{prefix}(?=[0-9]{{{num_digits}}}\z)"
        for prefix, num_digits in prefixes.items()
    )
    return f"^(?:{'|'.join(alternatives)})"


def valid_msisdn(number: Column, rules: NetworkRules = DEFAULT_RULES) -> Column:
    """Check whether the entire string is a valid home or foreign number. Null input returns null."""
    return number.rlike(
        _prefix_pattern({**rules.home_prefixes, **rules.foreign_prefixes})
    )


def foreign_country_code(number: Column, rules: NetworkRules = DEFAULT_RULES) -> Column:
    """Return the country code of a valid foreign number, or null for home and invalid numbers."""
    return regexp_substr(number, lit(_prefix_pattern(rules.foreign_prefixes)))
