"""Data quality gate that decides from a quality report whether a run can proceed."""

import logging

from pyspark.sql import DataFrame

from docktide.operators.quality import ERROR

logger = logging.getLogger(__name__)


def failed_checks(report_df: DataFrame) -> list[str]:
    """Log the report (one row per check) and return the names of failed error-level checks."""
    blocking_checks = []
    for check in report_df.collect():
        is_blocking = not check.passed and check.severity == ERROR
        level = (
            logging.INFO
            if check.passed
            else logging.ERROR if is_blocking else logging.WARNING
        )
        logger.log(
            level,
            "%s: %d against %d",
            check.check_name,
            check.observed,
            check.threshold,
        )
        if is_blocking:
            blocking_checks.append(check.check_name)
    return blocking_checks
