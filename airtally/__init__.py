"""Clean, rate and analyse mobile usage records with Apache Spark."""

from airtally.config import NetworkRules
from airtally.operators.mediation import mediate
from airtally.operators.messages import decode_messages, encode_records
from airtally.operators.rating import rate, rated_report

__all__ = [
    "NetworkRules",
    "decode_messages",
    "encode_records",
    "mediate",
    "rate",
    "rated_report",
]
