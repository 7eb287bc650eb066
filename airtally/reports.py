"""Registry for ``airtally report``: all functions that need only a dataset directory as input."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.plans.assurance import doubtful_charges, fraud, leakage
from airtally.plans.billing import bills, closing, revenue
from airtally.plans.contacts import social
from airtally.plans.mediation import feed, messages
from airtally.plans.models import (
    anomalies,
    churn,
    forecast,
    segments,
    technology,
    volume,
)
from airtally.plans.network import journeys, load, traffic
from airtally.plans.quality import history, raw_feed, topic
from airtally.plans.rating import job, ledger, tariff_changes, variants, what_if
from airtally.plans.sketches import summaries
from airtally.plans.steps import mediation_steps, rating_steps, storage_steps
from airtally.plans.store import corrections, erasure, inspection
from airtally.plans.subscribers import accounts, loading
from airtally.streaming import callbacks, charging, dedup, mediation, sessions, windows

Report = Callable[[SparkSession, str], DataFrame]

_MODULES_BY_AREA = {
    "Mediation": (feed, mediation, messages),
    "Rating": (job, ledger, tariff_changes, variants, what_if),
    "Lookups": (loading, accounts),
    "Store upkeep": (corrections, erasure, inspection),
    "Data quality": (topic, raw_feed, history),
    "Revenue assurance": (leakage, doubtful_charges, fraud),
    "Billing": (bills, closing, revenue),
    "Network": (load, traffic, journeys),
    "Live feed": (dedup, charging, windows, sessions, callbacks),
    "Contact graph": (social,),
    "Sketches": (summaries,),
    "Models": (volume, technology, segments, churn, forecast, anomalies),
    "Single steps": (storage_steps, mediation_steps, rating_steps),
}


def _is_report(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_reports_by_area() -> dict[str, list[Report]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions, grouped by functional area."""
    return {
        area: [
            function
            for module in modules
            for name, function in inspect.getmembers(module, inspect.isfunction)
            if function.__module__ == module.__name__
            and name[0] != "_"
            and _is_report(function)
        ]
        for area, modules in _MODULES_BY_AREA.items()
    }


def get_all_reports() -> dict[str, Report]:
    """Return all reports, keyed by function name."""
    return {
        report.__name__: report
        for reports in get_reports_by_area().values()
        for report in reports
    }
