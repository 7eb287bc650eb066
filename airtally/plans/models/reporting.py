"""Logging of model evaluation metrics computed on holdout data."""

import logging
import sys

log = logging.getLogger(__name__)


def log_model_metrics(metric_name: str, value: object) -> None:
    """Log the metric at INFO level, or print it to stderr if INFO logging is disabled."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", metric_name, value)
    else:
        print(f"{metric_name}: {value}", file=sys.stderr)
