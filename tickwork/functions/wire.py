"""Arrow IPC wire codecs, applied to batches of messages inside executor tasks.

Each message on the tick and aggregate topics is one self-describing Arrow IPC
*stream*. These functions take a ``pyarrow.RecordBatch`` of message rows (as
``mapInArrow`` hands them over) and return flat Arrow batches, so Spark moves
whole batches between the JVM and Python and only the per-message framing is
touched in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwork.schemas import AGGREGATE_WIRE, TICK_WIRE

TICK_FIELDS = ("symbol", "timestamp", "price")
AGGREGATE_FIELDS = ("symbol", "start", "end", "sum", "count")
_US_PER_UNIT = {"s": 1_000_000, "ms": 1_000, "us": 1, "ns": None}
_UTC_US = pa.timestamp("us", tz="UTC")
_EOS = b"\xff\xff\xff\xff\x00\x00\x00\x00"


def floor_to_micros(arr: pa.Array) -> pa.Array:
    """Timestamps of any unit and zone as UTC microseconds, rounded down.

    A zoneless timestamp is read as UTC. Nanoseconds are floored, so -1,001 ns
    gives -2 us (Arrow's own cast would raise or truncate toward zero).
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    unit = arr.type.unit
    ints = arr.cast(pa.int64())
    raw = pc.fill_null(ints, 0).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    if unit == "ns":
        us = np.floor_divide(raw, 1000)
    else:
        us = raw * _US_PER_UNIT[unit]
    mask = arr.is_null().to_numpy(zero_copy_only=False) if arr.null_count else None
    return pa.array(us, type=_UTC_US, mask=mask)


def read_stream(payload: bytes) -> tuple[pa.Schema | None, list[pa.RecordBatch] | None, str | None]:
    """Read an IPC stream to its end: ``(schema, batches, None)`` or ``(None, None, reason)``."""
    try:
        reader = pa.ipc.open_stream(payload)
        batches = list(reader)
        return reader.schema, batches, None
    except (pa.ArrowInvalid, pa.ArrowException, OSError, ValueError) as exc:
        return None, None, f"unreadable Arrow stream: {str(exc).splitlines()[0][:120]}"


def tick_schema_fault(schema: pa.Schema) -> str | None:
    """Why ``schema`` is not a tick message schema, or None when it is."""
    names = tuple(schema.names)
    if names != TICK_FIELDS:
        return f"fields are ({', '.join(names)}), expected (symbol, timestamp, price)"
    sym, ts, price = (schema.field(n).type for n in TICK_FIELDS)
    if not (pa.types.is_string(sym) or pa.types.is_large_string(sym)):
        return f"symbol is {sym}, expected string"
    if not pa.types.is_timestamp(ts):
        return f"timestamp is {ts}, expected a timestamp"
    if not pa.types.is_float64(price):
        return f"price is {price}, expected double"
    return None


def aggregate_schema_fault(schema: pa.Schema) -> str | None:
    """Why ``schema`` cannot be read as aggregates (fields are found by name)."""
    missing = [n for n in AGGREGATE_FIELDS if schema.get_field_index(n) < 0]
    if missing:
        return f"missing field(s): {', '.join(missing)}"
    if any(len(schema.get_all_field_indices(n)) > 1 for n in AGGREGATE_FIELDS):
        return "repeated field name"
    sym = schema.field("symbol").type
    if not (pa.types.is_string(sym) or pa.types.is_large_string(sym)):
        return f"symbol is {sym}, expected string"
    for n in ("start", "end"):
        if not pa.types.is_timestamp(schema.field(n).type):
            return f"{n} is {schema.field(n).type}, expected a timestamp"
    for n in ("sum", "count"):
        t = schema.field(n).type
        if not (pa.types.is_floating(t) or pa.types.is_integer(t)):
            return f"{n} is {t}, expected a number"
    return None


def _tick_columns(table: pa.Table) -> list[pa.Array]:
    return [
        table.column("symbol").combine_chunks().cast(pa.string()),
        floor_to_micros(table.column("timestamp")),
        table.column("price").combine_chunks(),
    ]


def ticks_of(payload: bytes) -> tuple[list[tuple], str | None]:
    """The ticks of one message, or why it is invalid."""
    schema, batches, reason = read_stream(payload)
    reason = reason or tick_schema_fault(schema)
    if reason is not None:
        return [], reason
    return list(zip(*(c.to_pylist() for c in _tick_columns(pa.Table.from_batches(batches, schema=schema))))), None


def _aggregate_columns(table: pa.Table) -> list[pa.Array]:
    return [
        table.column("symbol").combine_chunks().cast(pa.string()),
        floor_to_micros(table.column("start")),
        floor_to_micros(table.column("end")),
        table.column("sum").combine_chunks().cast(pa.float64()),
        table.column("count").combine_chunks().cast(pa.float64()),
    ]


def _decode_batch(
    batch: pa.RecordBatch,
    payload_col: str,
    keep: list[str],
    fault,
    columns,
    out_fields: list[pa.Field],
) -> pa.RecordBatch:
    payloads = batch.column(payload_col).to_pylist()
    source_rows: list[int] = []
    positions: list[np.ndarray] = []
    parts: list[list[pa.Array]] = []
    reject_rows: list[int] = []
    reasons: list[str] = []
    for i, payload in enumerate(payloads):
        if payload is None:
            continue
        schema, batches, reason = read_stream(payload)
        if reason is None:
            reason = fault(schema)
        if reason is not None:
            reject_rows.append(i)
            reasons.append(reason)
            continue
        table = pa.Table.from_batches(batches, schema=schema)
        if table.num_rows == 0:
            continue
        source_rows.append(i)
        positions.append(np.arange(table.num_rows, dtype=np.int32))
        parts.append(columns(table))

    counts = [len(p) for p in positions]
    take = np.concatenate(
        [
            np.repeat(np.asarray(source_rows, dtype=np.int64), np.asarray(counts, dtype=np.int64)),
            np.asarray(reject_rows, dtype=np.int64),
        ]
    )
    carried = batch.select(keep).take(pa.array(take, type=pa.int64()))
    n_rows, n_rej = int(sum(counts)), len(reject_rows)
    value_fields = out_fields[len(keep) + 1 : -1]
    value_cols = []
    for j, field in enumerate(value_fields):
        chunks = [p[j] for p in parts]
        decoded = pa.concat_arrays(chunks) if chunks else pa.array([], type=field.type)
        value_cols.append(pa.concat_arrays([decoded.cast(field.type), pa.nulls(n_rej, type=field.type)]))
    index = pa.concat_arrays(
        [
            pa.array(np.concatenate(positions) if positions else np.zeros(0, dtype=np.int32), type=pa.int32()),
            pa.nulls(n_rej, type=pa.int32()),
        ]
    )
    reason_col = pa.concat_arrays([pa.nulls(n_rows, type=pa.string()), pa.array(reasons, type=pa.string())])
    arrays = [carried.column(k) for k in keep] + [index] + value_cols + [reason_col]
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(out_fields))


def tick_decoder(keep: list[str], keep_fields: list[pa.Field], payload_col: str = "value"):
    """A ``mapInArrow`` function: message rows in, one row per tick or per reject out.

    Output columns: ``keep``, ``tick_index``, ``symbol``, ``timestamp``,
    ``price``, ``reason``. A valid payload gives one row per tick with a null
    reason; an invalid one gives a single row with null tick fields and the
    reason. Null payloads give nothing.
    """
    out_fields = list(keep_fields) + [
        pa.field("tick_index", pa.int32()),
        pa.field("symbol", pa.string()),
        pa.field("timestamp", _UTC_US),
        pa.field("price", pa.float64()),
        pa.field("reason", pa.string()),
    ]

    def run(batches):
        for batch in batches:
            yield _decode_batch(batch, payload_col, keep, tick_schema_fault, _tick_columns, out_fields)

    return run


def aggregate_decoder(keep: list[str], keep_fields: list[pa.Field], payload_col: str = "value"):
    """A ``mapInArrow`` function decoding aggregate messages, fields found by name.

    Output columns: ``keep``, ``row_index``, ``symbol``, ``start``, ``end``,
    ``sum``, ``count``, ``reason``.
    """
    out_fields = list(keep_fields) + [
        pa.field("row_index", pa.int32()),
        pa.field("symbol", pa.string()),
        pa.field("start", _UTC_US),
        pa.field("end", _UTC_US),
        pa.field("sum", pa.float64()),
        pa.field("count", pa.float64()),
        pa.field("reason", pa.string()),
    ]

    def run(batches):
        for batch in batches:
            yield _decode_batch(batch, payload_col, keep, aggregate_schema_fault, _aggregate_columns, out_fields)

    return run


def encode_one_row_streams(batch: pa.RecordBatch, schema: pa.Schema = AGGREGATE_WIRE) -> pa.Array:
    """One single-row IPC stream per row of ``batch`` (cast to ``schema``).

    The stream is the schema message, one record-batch message and the
    end-of-stream marker; the schema message is serialised once per batch of
    rows, which gives the same bytes as a stream writer per row.
    """
    table = pa.Table.from_batches([batch]).cast(schema)
    rb = table.combine_chunks().to_batches()
    head = schema.serialize().to_pybytes()
    out = []
    for part in rb:
        for i in range(part.num_rows):
            out.append(head + part.slice(i, 1).serialize().to_pybytes() + _EOS)
    return pa.array(out, type=pa.binary())


def pack_stream(table: pa.Table, schema: pa.Schema = TICK_WIRE) -> bytes:
    """All rows of ``table`` as one IPC stream with ``schema``."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_table(table.cast(schema))
    return sink.getvalue().to_pybytes()
