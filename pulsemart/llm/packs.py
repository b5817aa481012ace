"""Batched request/response lookups of corpus-wide n-gram statistics.

Exploding a corpus into one row per n-gram, grouping and joining back shuffles dozens of times its
size. Instead, documents are partitioned into packs of a few megabytes. A pack hash-partitions its
*distinct* n-grams and sends them to the shards as compressed columns. Each shard sees the requests
from all packs and responds in request order, so responses need no keys. However frequent an n-gram
is, its shard receives it only once per pack.

Per-pack logic is written as a generator that yields a ``ShardRequest``, is sent the responses and
finally returns its result rows. No state is kept between Spark stages: each stage replays the
generator on the pack's rows in a deterministic order, so a failed task can simply be retried.
"""

import math
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemart.llm.arrays import (
    factorize,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from pulsemart.llm.steps import with_salted_hash

# Maximum number of messages per sender. With more receivers, messages are regrouped in one extra
# shuffle for each power of this number, which keeps them large at any corpus size.
FAN_OUT = 512

_MESSAGE_SCHEMA = "node long, runs binary, records binary"
_MIN_PACK_BYTES = 1 << 19
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class ShardRequest:
    """A columnar batch of records, partitioned across shards by their 64-bit hash ``keys``."""

    keys: np.ndarray
    columns: Sequence[np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """Defines how shards respond to one type of request.

    ``respond`` receives the columns of all records for one shard and returns one value per record.
    If ``table`` is set, its rows for that ``shard`` are passed as the first argument.

    To aggregate requests across shards, set ``table`` to a function. It builds the table using
    ``gather(keep, schema)``, which returns the output of ``keep(shard, *columns)`` for all shards.
    """

    asked: Sequence[DTypeLike]
    answered: DTypeLike
    respond: Callable[..., np.ndarray]
    shards: int
    table: DataFrame | Callable[[Callable], DataFrame] | None = None


type Dialogue = Callable[[pa.Table], Generator[ShardRequest, np.ndarray, pa.Table]]


class Packs:
    """Rows with a ``doc_id`` and binary ``text``, in packs that stay balanced despite duplicates."""

    def __init__(self, rows: DataFrame, pack_bytes: int) -> None:
        row_bytes = F.length("text") + _BYTES_PER_ROW
        rows, total_bytes = with_salted_hash(
            rows, ["doc_id", "text"], row_bytes, pack_bytes
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            math.ceil(total_bytes / pack_bytes),
            min(parallelism, total_bytes // _MIN_PACK_BYTES),
            1,
        )
        self._rows = rows.withColumn("node", F.pmod("lot", self.count)).drop("lot")

    @property
    def schema(self) -> StructType:
        """The schema of each pack's input rows."""
        return self._rows.schema

    def converse(
        self, pack_fn: Dialogue, exchanges: Sequence[Exchange], schema: str
    ) -> DataFrame:
        """Run ``pack_fn`` on each pack through all exchanges and return the result rows."""
        return self._continue(pack_fn, exchanges, None, schema)

    def deliver(
        self,
        pack_fn: Dialogue,
        exchanges: Sequence[Exchange],
        keep: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return the output of ``keep(shard, *columns)`` for the last request instead of responding.

        If the last exchange has a table, the shard's rows of it are passed before the columns.
        """
        *earlier, last = exchanges
        route = _Route.between(self.count, last.shards, last.asked)
        requests = route.carry(self._continue(pack_fn, earlier, route, _MESSAGE_SCHEMA))
        return _gather_requests(requests, route, keep, schema, last.table)

    def _continue(
        self,
        pack_fn: Dialogue,
        exchanges: Sequence[Exchange],
        next_route: "_Route | None",
        schema: str,
    ) -> DataFrame:
        """Run the exchanges, then emit the next request on ``next_route`` or return result rows."""
        responses, routes = None, []
        for round_idx, exchange in enumerate(exchanges):
            request_route = _Route.between(self.count, exchange.shards, exchange.asked)
            response_route = _Route.between(
                exchange.shards, self.count, [exchange.answered]
            )
            requests = request_route.carry(
                self._play(
                    pack_fn, [*routes], responses, request_route, _MESSAGE_SCHEMA
                )
            )
            new_responses = response_route.carry(
                _answer_requests(requests, exchange, request_route, response_route)
            )
            new_responses = new_responses.withColumn("turn", F.lit(round_idx))
            responses = (
                new_responses if responses is None else responses.union(new_responses)
            )
            routes.append((request_route, response_route))
        return self._play(pack_fn, routes, responses, next_route, schema)

    def _play(
        self,
        pack_fn: Dialogue,
        routes: Sequence[tuple["_Route", "_Route"]],
        responses: DataFrame | None,
        next_route: "_Route | None",
        schema: str,
    ) -> DataFrame:
        def replay_pack(
            key: tuple[pa.Scalar, ...], rows: pa.Table, messages: pa.Table
        ) -> pa.Table:
            generator = pack_fn(
                rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            )
            try:
                request = next(generator)
                for round_idx, (request_route, response_route) in enumerate(routes):
                    _, (in_shard_order,) = response_route.open(
                        messages.filter(pc.equal(messages["turn"], round_idx))
                    )
                    in_request_order = np.empty_like(in_shard_order)
                    in_request_order[request_route.addressed(request.keys)[0]] = (
                        in_shard_order
                    )
                    request = generator.send(in_request_order)
            except StopIteration as stop:
                return stop.value
            order, receivers, counts = next_route.addressed(request.keys)
            runs = np.column_stack(
                [np.full(len(counts), key[0].as_py()), receivers, counts]
            )
            return next_route.post(
                runs, [column.take(order, axis=0) for column in request.columns]
            )

        packs = self._rows.groupBy("node")
        if responses is None:
            return packs.applyInArrow(
                lambda key, rows: replay_pack(key, rows, None), schema
            )
        return packs.cogroup(responses.groupBy("node")).applyInArrow(
            replay_pack, schema
        )


def frequency_request(hashes: np.ndarray, counts: np.ndarray) -> ShardRequest:
    """Build a request that sends a pack's local hash counts to look up their corpus frequencies."""
    return ShardRequest(
        hashes, [hashes >> 32, np.minimum(counts, np.iinfo(np.uint16).max)]
    )


def frequency_exchange(shards: int) -> Exchange:
    """Build an exchange that returns ceil(log2) of each hash's total count, so 0 if it is unique.

    Hashes in the same shard that share their upper 32 bits are counted together. Such collisions
    occasionally overestimate a frequency, but every pack gets the same estimate.
    """

    def respond(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, codes = factorize(hashes)
        return np.ceil(np.log2(np.bincount(codes, counts))).astype(np.uint8)[codes]

    return Exchange((np.uint32, np.uint16), np.uint8, respond, shards)


@dataclass(frozen=True)
class _Route:
    """Routes records from senders to receivers in one or more shuffles.

    A message holds a columnar batch of records and one (sender, receiver, count) row per run of
    records. It is addressed to a node, which in the last shuffle is the receiver itself.
    """

    senders: int
    receivers: int
    types: tuple[np.dtype, ...]
    hops: int
    fan_out: int

    @classmethod
    def between(
        cls, senders: int, receivers: int, dtypes: Sequence[DTypeLike]
    ) -> "_Route":
        max_nodes, hops = max(senders, receivers), 1
        while FAN_OUT**hops < max_nodes:
            hops += 1
        fan_out = next(n for n in range(1, FAN_OUT + 1) if n**hops >= max_nodes)
        return cls(senders, receivers, tuple(map(np.dtype, dtypes)), hops, fan_out)

    def addressed(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition keys by receiver; return the sort order, receivers and their record counts."""
        receivers = (keys % self.receivers).astype(np.min_scalar_type(self.receivers))
        order = np.argsort(receivers, kind="stable")
        starts = np.flatnonzero(run_start_mask(receivers[order]))
        return order, receivers[order[starts]], np.diff(starts, append=len(keys))

    def carry(self, messages: DataFrame) -> DataFrame:
        """Shuffle messages through the intermediate hops until addressed to their receivers."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda incoming: self.post(
                *_sort_by_receiver(*self.open(incoming)), hop
            )

        for hop in range(1, self.hops):
            messages = messages.groupBy("node").applyInArrow(
                make_relay(hop), _MESSAGE_SCHEMA
            )
        return messages

    def post(
        self, runs: np.ndarray, columns: Sequence[np.ndarray], hop: int = 0
    ) -> pa.Table:
        """Encode runs of records, already sorted by receiver, as compressed messages."""
        senders, receivers, counts = runs.astype(np.int64).T
        receiver_stride = self.fan_out ** (self.hops - 1 - hop)
        sender_stride = self.fan_out ** (hop + 1)
        nodes = senders // sender_stride * self.receivers + receivers // receiver_stride
        starts = np.flatnonzero(run_start_mask(nodes))
        offsets = sizes_to_offsets(counts)
        columns = [
            np.ascontiguousarray(x, dtype.base) for x, dtype in zip(columns, self.types)
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        headers = []
        payloads = []
        for start, end in pairwise([*starts, len(runs)]):
            stream, chunks = compressor.compressobj(), []
            for column in columns:
                # Split into byte planes: bytes of equal significance compress best together.
                values = column[offsets[start] : offsets[end]]
                for plane in values.view(np.uint8).reshape(-1, values.itemsize).T:
                    chunks.append(stream.compress(plane.tobytes()))
                    chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            payloads.append(b"".join([*chunks, stream.flush()]))
            headers.append(runs[start:end].astype(np.int64).tobytes())
        arrays = [
            nodes[starts],
            pa.array(headers, pa.binary()),
            pa.array(payloads, pa.binary()),
        ]
        return pa.table(arrays, ["node", "runs", "records"])

    def open(self, messages: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Decode a node's messages into runs and columns, ordered by sender."""
        headers = [
            np.frombuffer(x, np.int64).reshape(-1, 3)
            for x in messages["runs"].to_pylist()
        ]
        order = sorted(range(len(headers)), key=lambda idx: headers[idx][0, 0])
        offsets = sizes_to_offsets([headers[idx][:, 2].sum() for idx in order])
        columns = [np.empty(offsets[-1], dtype) for dtype in self.types]
        decompressor = zstandard.ZstdDecompressor()
        row_bytes = sum(x.itemsize for x in self.types)
        for idx, (start, end) in zip(order, pairwise(offsets)):
            compressed = messages["records"][idx].as_buffer()
            planes = decompressor.decompress(
                compressed, max_output_size=(end - start) * row_bytes
            )
            planes = np.frombuffer(planes, np.uint8)
            for column in columns:
                target = column[start:end].view(np.uint8).reshape(-1, column.itemsize)
                for byte, plane in enumerate(
                    planes[: target.size].reshape(-1, len(target))
                ):
                    target[:, byte] = plane
                planes = planes[target.size :]
        return (
            np.concatenate([np.zeros((0, 3), np.int64), *(headers[i] for i in order)]),
            columns,
        )


def _sort_by_receiver(
    runs: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    order = np.argsort(runs[:, 1], kind="stable")
    record_idx = concat_ranges(sizes_to_offsets(runs[:, 2])[order], runs[order, 2])
    return runs[order], [column.take(record_idx, axis=0) for column in columns]


def _gather_requests(
    questions: DataFrame,
    route: _Route,
    keep: Callable[..., pa.Table],
    schema: str,
    known: DataFrame | None = None,
) -> DataFrame:
    def process_shard(
        key: tuple[pa.Scalar, ...], messages: pa.Table, *table: pa.Table
    ) -> pa.Table:
        return keep(key[0].as_py(), *table, *route.open(messages)[1])

    shards = questions.groupBy("node")
    if known is None:
        return shards.applyInArrow(
            lambda key, messages: process_shard(key, messages), schema
        )
    cogrouped = shards.cogroup(known.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda key, messages, table: process_shard(key, messages, table), schema
    )


def _answer_requests(
    questions: DataFrame,
    exchange: Exchange,
    request_route: _Route,
    response_route: _Route,
) -> DataFrame:
    respond = exchange.respond

    def handle_requests(messages: pa.Table, *table: pa.Table) -> pa.Table:
        runs, columns = request_route.open(messages)
        return response_route.post(
            runs[:, [1, 0, 2]], [respond(*table, *columns)] if len(runs) else []
        )

    shards = questions.groupBy("node")
    if exchange.table is None:
        return shards.applyInArrow(
            lambda messages: handle_requests(messages), _MESSAGE_SCHEMA
        )
    lookup_table = exchange.table
    if not isinstance(lookup_table, DataFrame):
        lookup_table = lookup_table(partial(_gather_requests, questions, request_route))
    cogrouped = shards.cogroup(lookup_table.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda messages, table: handle_requests(messages, table), _MESSAGE_SCHEMA
    )
