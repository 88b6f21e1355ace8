"""An ingest stream stopped between two writes loses and repeats nothing."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from hammerprice.operators.store import VersionedTable
from hammerprice.plans import jobs
from hammerprice.sources.tables import Tables
from hammerprice.streaming.jobs import stream_ingest


def test_stop_before_files_are_retired(spark, small_dir, scratch, monkeypatch):
    t = Tables(spark, small_dir)
    t.id_batch_files.write.parquet(f"{scratch}/in")

    def run() -> VersionedTable:
        args = t.id_batch_files.schema, t.item_pages, t.listings, f"{scratch}/out", f"{scratch}/checkpoint"
        return stream_ingest(spark, f"{scratch}/in", *args, files_per_batch=100)

    append = VersionedTable.append

    def stop_at_log(self, df, part):
        if self.root.endswith("-handled"):
            raise OSError("stopped for the test")
        return append(self, df, part)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "append", stop_at_log)
        with pytest.raises(StreamingQueryException):
            run()
    handled = VersionedTable(spark, f"{scratch}/out-handled")
    assert not handled._committed()

    expect = jobs.ingest_id_batches(spark, small_dir)
    got = run().all_parts(t.listings.schema).select(*expect.columns).drop("id")
    assert sorted(map(str, got.collect())) == sorted(map(str, expect.drop("id").collect()))
    names = [r["file_name"] for r in handled.latest().collect()]
    assert sorted(names) == sorted(r[0] for r in t.id_batch_files.select("file_name").distinct().collect())
