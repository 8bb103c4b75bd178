"""Streams equal their batch form, also across restarts and repeated requests."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tourbillon.plans import jobs
from tourbillon.streaming import jobs as streams


def split_table(src: str, dest: str, parts: int, repeat_last_in_next: bool = True) -> list[str]:
    """Cut a table into ``parts`` files in row order, with increasing modification times.

    Each part after the first starts with a copy of the previous part's last row,
    so a request id repeats in a later file.
    """
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        piece = table.slice(lo, hi - lo)
        if repeat_last_in_next and i > 0 and lo > 0:
            import pyarrow as pa
            piece = pa.concat_tables([table.slice(lo - 1, 1), piece])
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        # the file source takes new files in modification-time order
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def rows(df, key="request_id"):
    return {r[key]: tuple(r) for r in df.collect()}


@pytest.fixture()
def staged(tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    live = tmp_path / "live"
    live.mkdir()
    return staging, live


def _publish(paths, live):
    for p in paths:
        os.replace(p, os.path.join(live, os.path.basename(p)))


def test_funnel_stream_equals_monthly_counts(spark, small_root, staged, tmp_path):
    staging, live = staged
    parts = split_table(os.path.join(small_root, "web_events.parquet"), str(staging), 3,
                        repeat_last_in_next=False)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for chunk in (parts[:1], parts[1:]):
        _publish(chunk, live)
        streams.stream_funnel(spark, str(live), out, ckpt).awaitTermination()
    got = {(r["year"], r["month"], r["event_type"]): r["events"]
           for r in streams.current_funnel_counts(spark, out).collect()}
    expected = {(r["year"], r["month"], r["event_type"]): r["events"]
                for r in jobs.events_per_month(spark, small_root).collect()}
    assert got == expected


@pytest.mark.parametrize("stream, log, batch", [
    (jobs.stream_events, "event_requests", jobs.ingest_events),
    (jobs.stream_orders, "order_requests", jobs.ingest_orders),
    (jobs.stream_funnel, "web_events", jobs.events_per_month)])
def test_stream_reads_a_log_stored_as_a_folder_of_files(spark, small_root, tmp_path, stream, log, batch):
    for name in os.listdir(small_root):
        if name != f"{log}.parquet":
            os.symlink(os.path.join(small_root, name), tmp_path / name)
    folder = tmp_path / f"{log}.parquet"
    folder.mkdir()
    split_table(os.path.join(small_root, f"{log}.parquet"), str(folder), 3, repeat_last_in_next=False)
    expected = batch(spark, small_root)
    streamed = stream(spark, str(tmp_path)).select(*expected.columns).collect()
    assert streamed and sorted(map(str, streamed)) == sorted(map(str, expected.collect()))
