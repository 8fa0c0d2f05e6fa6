"""Tests that materialized intermediate results stay readable until their scope ends and are then deleted."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark import cloudpickle

from tallyroute import Warehouse
from tallyroute.runtime import materialize, run_concurrently, scratch_scope
from tallyroute.streaming.runs import process_available_batches, backfill_stream


def get_scratch_folder(df) -> Path:
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def test_scratch_scope_deletes_only_its_own_data_across_threads_and_on_failure(spark):
    unscoped_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), scratch_scope(spark):
        outer_df = materialize(unscoped_df)
        with scratch_scope(spark):
            (inner_dir,) = run_concurrently(
                spark, lambda: get_scratch_folder(materialize(outer_df))
            )
            assert inner_dir.exists()
        assert not inner_dir.exists() and outer_df.count() == 3
        raise InterruptedError
    assert not get_scratch_folder(outer_df).exists() and unscoped_df.count() == 3


def test_materialize_is_picklable_inside_scratch_scope(spark):
    with scratch_scope(spark):
        materialize(spark.range(1))
        assert (
            cloudpickle.loads(cloudpickle.dumps(materialize))(spark.range(2)).count()
            == 2
        )


def test_stream_deletes_scratch_data_of_completed_batches(spark):
    warehouse = Warehouse.scratch(spark)
    scratch_dirs = []

    def run_job(stream):
        process_available_batches(
            warehouse,
            "count",
            stream,
            lambda batch_df, batch: scratch_dirs.append(
                get_scratch_folder(materialize(batch_df))
            ),
        )

    backfill_stream([spark.range(10)], "id", run_job)
    assert [scratch_dir.exists() for scratch_dir in scratch_dirs] == [False, False]
