"""Live aggregates: the latest row of each key, read from few folders however many batches there were."""

from __future__ import annotations

import os

import pytest

from trafficlens.streaming.live import current_folders, latest_snapshot, snapshot_writer


def test_a_reader_needs_the_last_whole_snapshot_and_the_batches_since(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        latest_snapshot(spark, scratch_dir, ["app"])
    write = snapshot_writer(scratch_dir, ["app"], span=3)
    expected = {}
    for batch_id in range(11):
        # Each batch changes two keys; NULL is a key too.
        changed = {None if batch_id % 2 else "DNS": batch_id, f"app{batch_id % 4}": 100 + batch_id}
        expected |= changed
        batch = spark.createDataFrame(list(changed.items()), "app string, total long")
        write(batch, batch_id)
        if batch_id in (4, 8):  # a batch repeated after a failure
            write(batch, batch_id)
        assert dict(map(tuple, latest_snapshot(spark, scratch_dir, ["app"]).collect())) == expected
    whole, since = current_folders(spark, scratch_dir)
    assert "until=000000000008" in whole and sorted(os.path.basename(os.path.dirname(f)) for f in since) == ["batch=10", "batch=9"]
