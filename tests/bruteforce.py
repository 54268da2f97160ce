"""Row-by-row reference decoders written with plain PyArrow and Python.

They share no code with the library, so a bug in the library's codecs cannot
hide behind the same bug here.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1)


def _to_micros(value, unit: str) -> int | None:
    if value is None:
        return None
    per = {"s": 1_000_000, "ms": 1_000, "us": 1}
    if unit == "ns":
        return value // 1000
    return value * per[unit]


def decode_tick_payload(payload: bytes):
    """List of (symbol, micros, price), or a string reason for an invalid payload."""
    try:
        reader = pa.ipc.open_stream(payload)
        batches = [b for b in reader]
    except Exception as exc:
        return f"bad stream {exc}"
    schema = reader.schema
    if schema.names != ["symbol", "timestamp", "price"]:
        return "bad fields"
    if str(schema.field("symbol").type) not in ("string", "large_string"):
        return "bad symbol type"
    if not str(schema.field("timestamp").type).startswith("timestamp"):
        return "bad timestamp type"
    if str(schema.field("price").type) != "double":
        return "bad price type"
    unit = schema.field("timestamp").type.unit
    out = []
    for b in batches:
        sym = b.column(0).to_pylist()
        ts = b.column(1).cast(pa.int64()).to_pylist()
        pr = b.column(2).to_pylist()
        for s, t, p in zip(sym, ts, pr):
            out.append((s, _to_micros(t, unit), p))
    return out


def decode_aggregate_payload(payload: bytes):
    """List of (symbol, start_us, end_us, sum, count), or a string reason."""
    try:
        reader = pa.ipc.open_stream(payload)
        table = reader.read_all()
    except Exception as exc:
        return f"bad stream {exc}"
    names = table.schema.names
    for n in ("symbol", "start", "end", "sum", "count"):
        if n not in names:
            return f"missing {n}"
    out = []
    cols = {}
    for n in ("start", "end"):
        unit = table.schema.field(n).type.unit
        cols[n] = [_to_micros(v, unit) for v in table.column(n).cast(pa.int64()).to_pylist()]
    for n in ("symbol", "sum", "count"):
        cols[n] = table.column(n).to_pylist()
    for i in range(table.num_rows):
        out.append(
            (
                cols["symbol"][i],
                cols["start"][i],
                cols["end"][i],
                None if cols["sum"][i] is None else float(cols["sum"][i]),
                None if cols["count"][i] is None else float(cols["count"][i]),
            )
        )
    return out


def micros_to_datetime(us: int | None):
    return None if us is None else EPOCH + dt.timedelta(microseconds=us)


def tick_log_rows(path: str):
    """(msg_id, tick_index, batch_id, symbol, timestamp, price) rows and rejected msg_ids."""
    t = pq.read_table(path).to_pylist()
    rows, rejects = [], []
    for r in t:
        if r["value"] is None:
            continue
        got = decode_tick_payload(r["value"])
        if isinstance(got, str):
            rejects.append(r["msg_id"])
            continue
        for i, (s, us, p) in enumerate(got):
            rows.append((r["msg_id"], i, r["batch_id"], s, micros_to_datetime(us), p))
    return rows, rejects


def aggregate_log_rows(path: str):
    """(msg_id, row_index, partition, offset, received_at, symbol, start, end, sum, count) and rejects."""
    t = pq.read_table(path).to_pylist()
    rows, rejects = [], []
    for r in t:
        if r["value"] is None:
            continue
        got = decode_aggregate_payload(r["value"])
        if isinstance(got, str):
            rejects.append(r["msg_id"])
            continue
        rec = r["received_at"].replace(tzinfo=None)
        for i, (s, a, b, sm, c) in enumerate(got):
            rows.append(
                (r["msg_id"], i, r["partition"], r["offset"], rec, s, micros_to_datetime(a), micros_to_datetime(b), sm, c)
            )
    return rows, rejects
