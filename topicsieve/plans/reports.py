"""Job reports that record the result or skip reason for every catalog entry."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from topicsieve.sources.outputs import RunOutputs

log = logging.getLogger(__name__)

DONE = "done"
NO_DATA = "no_data"
NO_PATTERN = "no_pattern"
NO_POSITIVES = "no_positives"
TOO_FEW = "too_few"
NO_MODEL = "no_model"

# Job metrics keyed by collection id. Every entry has at least a status.
CollectionMetrics = dict[str, dict[str, object]]
Report = list[dict[str, object]]


@dataclass(frozen=True)
class JobResult:
    """A job's result rows, output locations, and report with one entry per collection."""

    rows: DataFrame
    outputs: RunOutputs
    report: Report


def labelling_status(counts: Row, needs_model: bool) -> str:
    """Return a collection's status based on its `labeling.class_counts` row."""
    if not counts.has_pattern:
        return NO_PATTERN
    if counts.n_positives == 0:
        return NO_POSITIVES
    return TOO_FEW if needs_model and not counts.trainable else DONE


def account(
    outputs: RunOutputs, facts: CollectionMetrics, named: bool = True
) -> Report:
    """Build a report with one entry per collection in the catalog.

    Collections missing from `facts` are reported as `NO_DATA`. If `named`, completed entries include their output name.
    """
    report = []
    for collection_id, output_name in outputs.names.items():
        entry = {
            "collection_id": collection_id,
            **facts.get(collection_id, {"status": NO_DATA, "n_records": 0}),
        }
        report.append(
            {
                **entry,
                "output_name": (
                    output_name if named and entry["status"] == DONE else None
                ),
            }
        )
    return report


def file_report(
    outputs: RunOutputs, facts: CollectionMetrics, named: bool = True
) -> Report:
    """Write the report built by `account` alongside the outputs, and log skipped collections and training errors."""
    report = account(outputs, facts, named)
    outputs.write_report(report)
    for entry in report:
        if entry["status"] != DONE:
            log.info(
                "skipped collection %s: %s", entry["collection_id"], entry["status"]
            )
        elif "error_rate" in entry:
            log.info(
                "collection %s has a training error of %.4f",
                entry["collection_id"],
                entry["error_rate"],
            )
    return report
