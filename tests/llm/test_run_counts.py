"""Tests that distinct page counts per text run are exact regardless of partitioning."""

import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pulsemart.llm.run_counts import RunCounter, Runs, flatten_hashes


@pytest.mark.parametrize(("passes", "shards"), [(1, 1), (3, 5)])
def test_counts_each_page_version_once_regardless_of_pass_count(spark, passes, shards):
    rng = random.Random(0)
    rows = []
    versions_by_run = defaultdict(set)
    hashes = [rng.getrandbits(64) - (1 << 63) for _ in range(400)]
    for cohort, size in enumerate([1, 2, *[150] * 8]):
        # Two versions shared across cohorts, one whose low bits collide with a shared version, and one unique.
        versions = [
            *rng.choices(hashes[:4], k=2),
            hashes[0] ^ (cohort + 1) << 40,
            cohort + 1,
        ]
        runs, page_indices = rng.choices(hashes, k=size), rng.choices(range(4), k=size)
        rows.append(
            {"cohort": cohort, "versions": versions, "runs": runs, "page": page_indices}
        )
        for run, page_index in zip(runs, page_indices):
            versions_by_run[run].add(versions[page_index])

    def extract_runs(batch: pa.RecordBatch | pa.Table) -> Runs:
        runs, page_indices, versions = (
            flatten_hashes(batch[column]) for column in ("runs", "page", "versions")
        )
        _, first_indices, inverse = np.unique(
            runs, return_index=True, return_inverse=True
        )
        return Runs(runs, first_indices[inverse], page_indices, versions)

    table = pa.Table.from_pylist(rows)
    cohorts_df = spark.createDataFrame(table)
    counter = replace(
        RunCounter.of(cohorts_df, 0, 0), passes=passes, shards_per_pass=shards
    )
    totals = counter.count(cohorts_df, extract_runs).toArrow()
    for cohort, row in enumerate(rows):
        cohort_totals = totals.filter(pc.equal(totals["cohort"], cohort))
        page_counts = counter.pages_with(
            extract_runs(table[cohort : cohort + 1]), cohort_totals
        )
        assert page_counts.tolist() == [
            len(versions_by_run[run]) for run in row["runs"]
        ]
