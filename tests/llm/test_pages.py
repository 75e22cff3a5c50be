import numpy as np
import pytest

from clickmill import runtime
from clickmill.llm import frames
from clickmill.llm.pages import (
    MAX_DIRECT_SHARDS,
    RoutedRecords,
    partition_into_pages,
    from_pages,
    build_pages,
    save_by_shard,
)

RECORD_DTYPE = np.dtype([("number", "i8"), ("text", "S40")])


def test_coalesces_small_batches_into_about_one_page_per_shard():
    records = np.array(
        [(number, b"record %d" % number) for number in range(50_000)], RECORD_DTYPE
    )
    [batch] = partition_into_pages(
        (RoutedRecords(chunk, chunk["number"]) for chunk in np.split(records, 100)), 500
    )
    pages = list(from_pages([batch], RECORD_DTYPE))
    assert len(pages) < 510
    assert all(
        (page["number"] % 500 == shard).all()
        for shard, page in zip(batch["shard"].to_pylist(), pages)
    )
    assert np.array_equal(
        np.concatenate(pages),
        np.concatenate([records[shard::500] for shard in range(500)]),
    )


def test_intermediate_shuffle_merges_small_pages_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_TASKS", 1)
    dtype = RECORD_DTYPE
    num_shards = MAX_DIRECT_SHARDS + 1
    num_partitions = 6

    def read_records(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield RoutedRecords(
                np.array(
                    [(number, b"record %d" % number) for number in numbers], dtype
                ),
                numbers,
            )

    pages_table = (
        build_pages(
            spark.range(0, num_partitions * num_shards, 1, num_partitions),
            read_records,
            dtype,
            num_shards,
        )
        .toArrow()
        .sort_by("shard")
    )
    assert pages_table["shard"].to_pylist() == list(range(num_shards))
    for shard, page in enumerate(from_pages(pages_table.to_batches(), dtype)):
        assert sorted(page.tolist()) == [
            (n, b"record %d" % n)
            for n in range(shard, num_partitions * num_shards, num_shards)
        ]


def test_reads_saved_pages_by_shard_and_raises_on_missing_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        runtime, "_shared_folder", lambda _: f"{tmp_path}/shard=7/100% é"
    )
    pages_df = spark.createDataFrame(
        [(0, b"a"), (2, b"b"), (None, None), (0, b"c")], "shard int, page binary"
    )
    with runtime.scratch_scope():
        _, shard_store = save_by_shard(pages_df)
        pages_by_shard = [
            sorted(
                page
                for batch in shard_store.read(shard)
                for page in batch["page"].to_pylist()
            )
            for shard in range(3)
        ]
    assert pages_by_shard == [[b"a", b"c"], [], [b"b"]]
    with pytest.raises(FileNotFoundError):
        list(shard_store.read(0))


def test_empty_input_produces_no_pages():
    assert list(partition_into_pages([], 8)) == []
