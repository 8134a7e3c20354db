"""Job reporting: warnings about skipped input and CSV summary reports."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.workspace import materialize

log = logging.getLogger("tickwright")


def log_problem_rows(problems: DataFrame, description: str, id_column: str) -> int:
    """Return the number of problem rows, logging a warning with the count and `id_column` range if there are any."""
    count, min_id, max_id = problems.agg(
        F.count("*"), F.min(id_column), F.max(id_column)
    ).first()
    if count:
        log.warning(
            "%d %s (%s from %s to %s)", count, description, id_column, min_id, max_id
        )
    return count


def report_problems(
    problems: DataFrame, description: str, folder: str, name: str
) -> DataFrame:
    """Log any problem rows, identified by their first column, write them to a report and return them materialized."""
    materialized_problems = materialize(problems)
    if log_problem_rows(
        materialized_problems, description, materialized_problems.columns[0]
    ):
        write_report(materialized_problems, folder, name)
    return materialized_problems


def write_report(rows: DataFrame, folder: str, name: str) -> None:
    """Write a CSV report to `<folder>/<name>/<UTC time>`, preserving reports from earlier runs."""
    path = f"{folder}/{name}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%f}"
    rows.write.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    log.info("The %s report is in %s", name, path)
