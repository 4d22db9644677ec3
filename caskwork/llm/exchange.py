"""Batched shuffle for keys too numerous to store as rows, such as one per word or byte of a corpus.

A *block* is a bounded group of rows. It deduplicates its keys and sends one compressed packet to each *shard*
of the key space, so Spark shuffles packets instead of individual keys. Each packet entry is a few 64-bit
integer *fields*: the key, followed by the values to aggregate by key.

With many shards, a block would have only a few entries per shard, so packets are routed through *relays*. A
relay merges entries from several blocks for a *span* of shards and repartitions them into narrower spans. Each
sender has at most ``FAN_OUT`` receivers, and even a hot key produces only one entry per sender. This keeps
packets large and groups bounded regardless of corpus size.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caskwork.llm.buffers import GroupIndex, lengths_to_offsets, find_run_starts
from caskwork.llm.documents import hash_bucket
from caskwork.session import register_pickle_by_value

register_pickle_by_value(__name__)

FAN_OUT = 2**9
PACKET_DDL = "block bigint, shard bigint, entries bigint, payload binary"
PACKET = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "entries": pa.int64(),
        "payload": pa.binary(),
    }
)

Fields = Sequence[np.ndarray]


class ShuffleRoute(NamedTuple):
    """Routing settings: the number of consecutive shards per packet and the reducer for each value field."""

    span: int
    merges: tuple[np.ufunc, ...]


def plan_route(num_shards: int, *reducers: np.ufunc) -> ShuffleRoute:
    """Plan a route for blocks that each send to at most ``num_shards`` consecutive shards."""
    span = 1
    while span * FAN_OUT < num_shards:
        span *= FAN_OUT
    return ShuffleRoute(span, reducers)


def query_shards(
    blocks: DataFrame,
    route: ShuffleRoute,
    request_fn: Callable[[pa.Table], tuple[np.ndarray, Fields]],
    response_fn: Callable[..., Fields],
    finalize_fn: Callable[[pa.Table, np.ndarray | None], pa.Table],
    schema: str,
    shard_data: DataFrame | None = None,
) -> DataFrame:
    """Send requests from each ``block`` of rows to the shards, then process the block with the responses.

    ``request_fn`` returns the shard IDs of a block's requests, which must be ascending, and their fields.
    ``response_fn`` receives a shard's merged requests sorted by key, followed by that ``shard``'s rows of
    ``shard_data`` if provided. ``finalize_fn`` receives the block again, possibly in a different row order,
    and the responses in request order, or None if the block made no requests.
    """

    def handle_requests(packets: pa.Table, *shard_rows: pa.Table) -> pa.Table:
        if not len(packets):
            return PACKET.empty_table()
        groups, merged = merge_packets(packets, route.merges)
        return _build_responses(packets, groups, response_fn(merged, *shard_rows))

    def handle_responses(block: pa.Table, packets: pa.Table) -> pa.Table:
        return finalize_fn(
            block, _entries(packets.sort_by("shard")) if len(packets) else None
        )

    requests = _build_requests(blocks, route, request_fn)
    if route.span > 1:
        relays, next_route = _route_to_relays(requests, route)
        forward_requests = partial(_forward_requests, route)
        relay_responses = partial(_relay_responses, route)
        responses = query_shards(
            relays,
            next_route,
            forward_requests,
            response_fn,
            relay_responses,
            PACKET_DDL,
            shard_data,
        )
    elif shard_data is None:
        responses = requests.groupBy("shard").applyInArrow(
            lambda packets: handle_requests(packets), PACKET_DDL
        )
    else:
        cogrouped = requests.groupBy("shard").cogroup(shard_data.groupBy("shard"))
        responses = cogrouped.applyInArrow(
            lambda packets, shard_rows: handle_requests(packets, shard_rows), PACKET_DDL
        )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(handle_responses, schema)
    )


def route_packets(packets: DataFrame, route: ShuffleRoute) -> DataFrame:
    """Relay packets that need no response until each targets a single ``shard``."""
    while route.span > 1:
        relays, next_route = _route_to_relays(packets, route)
        packets = _build_requests(relays, next_route, partial(_forward_requests, route))
        route = next_route
    return packets


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into shards, so sorted hashes yield sorted shard IDs."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int64
    )


def to_packets(
    block: int, route: ShuffleRoute, shard_ids: np.ndarray, fields: Fields
) -> pa.Table:
    """Build one packet per run of entries with the same target span. Relayed entries end with their shard ID."""
    if route.span > 1:
        shard_ids, fields = shard_ids - shard_ids % route.span, [*fields, shard_ids]
    rows = [
        {
            "block": block,
            "shard": shard_ids[start],
            "entries": end - start,
            "payload": pack([field[start:end] for field in fields]),
        }
        for start, end in pairwise([*find_run_starts(shard_ids), len(shard_ids)])
    ]
    return pa.Table.from_pylist(rows, PACKET)


def merge_packets(
    packets: pa.Table, reducers: Sequence[np.ufunc]
) -> tuple[GroupIndex, Fields]:
    """Aggregate packet entries by key. Return the group index and one merged entry per key, sorted by key."""
    entries = _entries(packets)
    num_key_fields = len(entries) - len(reducers)
    groups = GroupIndex(entries[0])
    for field in entries[1:num_key_fields]:
        groups = GroupIndex(groups.numbers() << 32 | GroupIndex(field).numbers())
    return groups, [
        *map(groups.pick, entries[:num_key_fields]),
        *map(groups.reduce, reducers, entries[num_key_fields:]),
    ]


def pack(fields: Fields) -> bytes:
    """Compress fields by byte plane, so the unused high bytes of small integers compress away."""
    matrix = np.stack(fields, dtype="<i8", casting="unsafe")
    planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    return bytes([len(fields)]) + zstandard.compress(
        np.ascontiguousarray(planes).ravel(), 1
    )


def unpack_payload(payload: bytes) -> np.ndarray:
    """Decompress a payload into a signed integer matrix with one row per field."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8)
    planes = planes.reshape(payload[0], 8, len(planes) // (8 * payload[0]))
    return np.stack([planes[:, byte] for byte in range(8)], axis=2).view("<i8")[:, :, 0]


def _build_requests(
    blocks: DataFrame,
    route: ShuffleRoute,
    request_fn: Callable[[pa.Table], tuple[np.ndarray, Fields]],
) -> DataFrame:
    def build_packets(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        return to_packets(key[0].as_py(), route, *request_fn(block))

    return blocks.groupBy("block").applyInArrow(build_packets, PACKET_DDL)


def _entries(packets: pa.Table) -> np.ndarray:
    return np.concatenate(
        [unpack_payload(payload.as_py()) for payload in packets["payload"]], axis=1
    )


def _build_responses(
    packets: pa.Table, groups: GroupIndex, responses: Fields
) -> pa.Table:
    by_entry = list(map(groups.expand, responses))
    offsets = lengths_to_offsets(packets["entries"].to_numpy())
    payloads = [
        pack([field[start:end] for field in by_entry])
        for start, end in pairwise(offsets)
    ]
    return pa.table(
        [packets["block"], packets["shard"], packets["entries"], payloads],
        schema=PACKET,
    )


def _route_to_relays(
    packets: DataFrame, route: ShuffleRoute
) -> tuple[DataFrame, ShuffleRoute]:
    """Assign packets to relays, which act as the next hop's blocks, and plan that hop's route.

    A span has one relay per shard, so each relay receives about one shard's worth of data.
    """
    relay = col("shard") + hash_bucket(route.span, "sender")
    return packets.withColumnRenamed("block", "sender").withColumn(
        "block", relay
    ), plan_route(route.span, *route.merges)


def _forward_requests(
    route: ShuffleRoute, packets: pa.Table
) -> tuple[np.ndarray, Fields]:
    _, (*fields, shard_ids) = merge_packets(packets, [*route.merges, np.minimum])
    order = np.argsort(shard_ids, kind="stable")
    return shard_ids[order], [field[order] for field in fields]


def _relay_responses(
    route: ShuffleRoute, packets: pa.Table, responses: np.ndarray
) -> pa.Table:
    groups, (*_, shard_ids) = merge_packets(packets, [*route.merges, np.minimum])
    by_key = np.empty_like(responses)
    by_key[:, np.argsort(shard_ids, kind="stable")] = responses
    return _build_responses(
        packets.drop_columns("block").rename_columns({"sender": "block"}),
        groups,
        by_key,
    )
