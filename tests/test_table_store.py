"""How the table store writes its files."""

from __future__ import annotations

import glob
import uuid

import pyarrow.parquet as pq
import pytest

from orderflow.sources.tables import TableStore


@pytest.mark.parametrize("way", ["overwrite", "save", "append"])
def test_stored_tables_are_compressed_well(spark, scratch, way):
    store = TableStore(spark, f"{scratch}/store-{uuid.uuid4().hex}")
    getattr(store, way)(spark.range(100).withColumnRenamed("id", "n"), "bronze", f"numbers_{way}")
    files = glob.glob(f"{store.path('bronze', f'numbers_{way}')}/*.parquet")
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if pq.ParquetFile(f).metadata.num_rows} == {"ZSTD"}
    assert store.read("bronze", f"numbers_{way}").count() == 100
