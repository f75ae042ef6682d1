"""Incremental maintenance of the current payments and of cohort cells from streamed exports."""

from retentio.streaming.cohort_cells import read_cohort_cells, start_cohort_cells
from retentio.streaming.current import (
    incremental_cohort_retention_job,
    read_current_payments,
    start_current_payments,
    stream_current_payments_job,
)

__all__ = [
    "incremental_cohort_retention_job",
    "read_cohort_cells",
    "read_current_payments",
    "start_cohort_cells",
    "start_current_payments",
    "stream_current_payments_job",
]
