"""Count the distinct pages containing each token run (n-gram), across all cohorts of pages.

Each cohort sends partial counts (*reports*) for its distinct runs, sharded by the run's 64-bit
hash. Each shard sums the reports and returns the totals in report order, so they need no keys.

The hashes are incompressible and several times larger than the compressed text, so the shards are
processed in a few passes. Each pass materializes its totals and releases its shuffle files before
the next one starts.

Pages with the same version are counted once. A version that may occur in several cohorts is
reported with its id in ``names``, so the shard can deduplicate it. All other versions use id 0 and
are pre-aggregated into one count per run.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.arrays import (
    distinct,
    factorize,
    find,
    sizes_to_offsets,
    run_start_mask,
    sort_with_order,
)
from pulsemart.llm.steps import map_groups, stored
from pulsemart.llm.texts import list_array

_REPORTS_SCHEMA = (
    "cohort long, shard long, runs array<long>, names array<long>, counts array<int>"
)
_TOTALS_SCHEMA = "cohort long, shard long, totals array<int>"
_STORED_TOTALS_SCHEMA = "cohort long, shard long, totals binary"

_SMALLEST_SHARD_RUNS = 1 << 16
_SHARD_RUNS = 1 << 21
_MIN_PASS_BYTES = 4 << 20
# Every pass scans all cohorts, so the number of passes must not grow with the compression ratio.
_MAX_PASSES = 8
_VERSION_BITS = 1 << 26


@dataclass(frozen=True)
class Runs:
    """All run occurrences in a cohort, each with its hash, first-occurrence index and page.

    ``versions`` holds one non-zero value per page.
    """

    hashes: np.ndarray
    first: np.ndarray
    page: np.ndarray
    versions: np.ndarray


@dataclass(frozen=True)
class _SharedVersions:
    """Fixed-size bitmap of the versions found in several cohorts, stored as its non-zero words.

    A false positive only causes a version to be reported by id, which does not affect the counts.
    """

    places: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, cohorts: DataFrame) -> "_SharedVersions":
        versions_df = cohorts.select(
            F.explode(F.array_distinct("versions")).alias("version")
        )
        shared_df = versions_df.groupBy("version").count().filter("count > 1")
        bits_df = shared_df.select(
            F.pmod("version", _VERSION_BITS).cast("int").alias("bit")
        )
        bits_by_word = bits_df.groupBy(F.expr("bit div 64 AS place"))
        bitmap = (
            bits_by_word.agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
            .toArrow()
            .sort_by("place")
        )
        return cls(*(column.to_numpy().view(np.uint64) for column in bitmap.columns))

    def names(self, versions: np.ndarray) -> np.ndarray:
        """Return the versions, replacing those known to occur in only one cohort with 0."""
        bits = versions % _VERSION_BITS
        word_idx = find(self.places, bits // 64)
        words = np.zeros_like(versions)
        words[word_idx >= 0] = self.words[word_idx[word_idx >= 0]]
        return versions * (words >> bits % 64 & 1)


@dataclass(frozen=True)
class RunCounter:
    """Sharded, multi-pass run counter for materialized cohorts, each a row with ``versions``."""

    passes: int
    shards_per_pass: int
    shared: _SharedVersions

    @classmethod
    def of(cls, cohorts: DataFrame, n_runs: int, pass_bytes: int) -> "RunCounter":
        """Create a counter for up to ``n_runs`` reports, with about ``pass_bytes`` of hashes per pass."""
        passes = math.ceil(8 * n_runs / max(pass_bytes, _MIN_PASS_BYTES))
        passes = min(max(passes, 1), _MAX_PASSES)
        runs_per_pass = n_runs // passes
        parallelism = cohorts.sparkSession.sparkContext.defaultParallelism
        shards = max(
            math.ceil(runs_per_pass / _SHARD_RUNS),
            min(parallelism, runs_per_pass // _SMALLEST_SHARD_RUNS),
            1,
        )
        return cls(passes, shards, _SharedVersions.of(cohorts))

    def count(
        self, cohorts: DataFrame, extract_runs: Callable[[pa.RecordBatch], Runs]
    ) -> DataFrame:
        """Return materialized totals per ``cohort``, reading each row's runs with ``extract_runs``."""
        pass_dfs = []
        for pass_idx in range(self.passes):
            reports = cohorts.mapInArrow(
                partial(self._report, pass_idx, extract_runs), _REPORTS_SCHEMA
            )
            totals = reports.groupBy("shard").applyInArrow(
                _sum_run_counts, _TOTALS_SCHEMA
            )
            pass_dfs.append(
                stored(
                    map_groups(
                        totals, ["cohort"], _compress_totals, _STORED_TOTALS_SCHEMA
                    )
                )
            )
        return reduce(DataFrame.union, pass_dfs)

    def pages_with(self, runs: Runs, totals: pa.Table) -> np.ndarray:
        """Look up the distinct page version count of each run occurrence in a cohort's totals."""
        compressed_totals = totals.sort_by("shard")["totals"].to_pylist()
        _, first_idx, _, _ = self._reports(runs, np.arange(len(runs.first)))
        n_pages = np.zeros(len(runs.first), np.int64)
        n_pages[first_idx] = np.frombuffer(
            b"".join(map(zstandard.decompress, compressed_totals)), "<i4"
        )
        return n_pages[runs.first]

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % (self.passes * self.shards_per_pass)).view(np.int64)

    def _reports(self, runs: Runs, indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Aggregate the given occurrences into (shard, run, version id, count), sorted by shard."""
        versions, version_idx = factorize(runs.versions)
        shared_ids, shared_idx = factorize(self.shared.names(versions))
        pairs = distinct(runs.first[indices] << 32 | version_idx[runs.page[indices]])
        reports, report_idx = factorize(
            shared_idx[pairs & 0xFFFFFFFF].astype(np.int64) << 32 | pairs >> 32
        )
        shard_ids, order = sort_with_order(
            self._shard(runs.hashes[reports & 0xFFFFFFFF])
        )
        reports = reports[order]
        counts = np.bincount(report_idx).astype(np.int32)[order]
        return shard_ids, reports & 0xFFFFFFFF, shared_ids[reports >> 32], counts

    def _report(
        self,
        pass_idx: int,
        extract_runs: Callable[[pa.RecordBatch], Runs],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row of partial counts per cohort and non-empty shard in the given pass."""
        for cohort in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            runs = extract_runs(cohort)
            indices = np.flatnonzero(
                self._shard(runs.hashes) // self.shards_per_pass == pass_idx
            )
            shard_ids, first_idx, shared_ids, counts = self._reports(runs, indices)
            starts = np.flatnonzero(run_start_mask(shard_ids))
            columns = [
                runs.hashes[first_idx].view(np.int64),
                shared_ids.view(np.int64),
                counts,
            ]
            list_columns = [
                list_array(column, np.append(starts, len(shard_ids)))
                for column in columns
            ]
            keys = [pa.repeat(cohort["cohort"][0], len(starts)), shard_ids[starts]]
            yield pa.record_batch(
                [*keys, *list_columns], ["cohort", "shard", "runs", "names", "counts"]
            )


def flatten_hashes(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow ``list<int64>`` column into a uint64 array."""
    return pc.list_flatten(list_column).to_numpy().view(np.uint64)


def _sum_run_counts(reports: pa.Table) -> pa.Table:
    """Sum the cohorts' partial counts for each run in a shard, counting shared versions once."""
    (runs, run_idx), shared_ids = factorize(
        flatten_hashes(reports["runs"])
    ), flatten_hashes(reports["names"])
    counts = pc.list_flatten(reports["counts"]).to_numpy()
    is_shared = shared_ids > 0
    pairs = distinct(
        run_idx[is_shared].astype(np.int64) << 32 | factorize(shared_ids[is_shared])[1]
    )
    totals = np.bincount(run_idx, counts * ~is_shared) + np.bincount(
        pairs >> 32, minlength=len(runs)
    )
    offsets = sizes_to_offsets(pc.list_value_length(reports["runs"]).to_numpy())
    totals = list_array(totals.astype(np.int32)[run_idx], offsets)
    return reports.select(["cohort", "shard"]).append_column("totals", totals)


def _compress_totals(totals: pa.Table) -> pa.Table:
    """Compress a cohort's totals for one pass into a single row keyed by their lowest shard."""
    totals = totals.sort_by("shard")
    compressed = zstandard.compress(
        pc.list_flatten(totals["totals"]).to_numpy().astype("<i4")
    )
    return totals.select(["cohort", "shard"])[:1].append_column(
        "totals", pa.array([compressed])
    )
