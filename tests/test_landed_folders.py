"""Streams over trees of very many small folders."""

from __future__ import annotations

import json
import os

from shelfprice.streaming import jobs


def test_folders_are_listed_by_few_tasks(spark, scratch):
    """A task for each folder takes longer than to list it."""
    folders = 40 * max(spark.sparkContext.defaultParallelism, 8) // 8
    for i in range(folders):
        folder = os.path.join(scratch, "landed", "source=home", "captured_at=2026-04-20 08%3A00%3A00", f"payload_id=p{i}")
        os.makedirs(folder)
        # Made-up responses of one product each.
        product = {"sku": f"H{i}", "name": f"Water {i}", "price": 10, "finalPrice": 10}
        with open(os.path.join(folder, "page1.json"), "w") as f:
            json.dump({"data": {"products": [product]}}, f)

    def stages():
        tracker = spark.sparkContext.statusTracker()
        found = {i: tracker.getStageInfo(i) for i in range(20_000)}
        return {i: stage.numTasks for i, stage in found.items() if stage}

    before = stages()
    assert jobs.stream_landed_files(spark, os.path.join(scratch, "landed"), os.path.join(scratch, "store")).count() == folders
    assert max(n for i, n in stages().items() if i not in before) < folders
