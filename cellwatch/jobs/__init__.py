"""End-to-end jobs: curate and load, build the warehouse, merge new samples, quarantine faulty ones, compare stored copies, explore a dataset."""

from cellwatch.jobs.compare import compare_copies
from cellwatch.jobs.explore import explore_dataset
from cellwatch.jobs.merge import merge_new_arrivals
from cellwatch.jobs.quarantine import quarantine_samples
from cellwatch.jobs.warehouse import build_warehouse

__all__ = ["build_warehouse", "compare_copies", "explore_dataset", "merge_new_arrivals", "quarantine_samples"]
