from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.operators import records
from weirline.sources.store import Transaction, VersionedStore


@pytest.fixture
def store(spark, tmp_path) -> VersionedStore:
    return VersionedStore(spark, str(tmp_path))


def interrupt_run(txn: Transaction) -> None:
    raise InterruptedError


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("weirline.sources.store.MERGE_FOLDERS", 3)
    folder_counts = []
    for number in range(20):
        txn = store.begin()
        assert (
            txn.append("numbers", spark.range(number, number + 1, numPartitions=1))
            .first()
            .id
            == number
        )
        txn.commit()
        folder_counts.append(len(txn.paths("numbers")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3, 4]
    assert_rows_equal(
        store.published().read("numbers"), [(number,) for number in range(20)]
    )
