"""Publishing documents, the stored search index and file summaries against independent versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lumireview.operators import documents
from lumireview.plans import inputs, statistics, text
from tests.conftest import data_root
from tests.fixtures import review_records


def test_product_counts_from_file_summaries(spark, scratch_dir):
    raw = spark.read.parquet(str(data_root() / "sf0.01" / "review_records.parquet"))
    files = {}
    for row in raw.select("source_file", "product_id").distinct().collect():
        if row.product_id.strip():
            files.setdefault(row.source_file, set()).add(row.product_id.strip())
    first, *_, last = sorted(files)
    for name, part in (("one", F.col("source_file") > first), ("two", F.col("source_file").isin(first, last))):
        raw.where(part).write.parquet(f"{scratch_dir}/{name}/review_records.parquet")
        result = statistics.reviewed_products_so_far(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/store")
    got = {r.source_file: (r.approx_products, r.approx_products_so_far) for r in result.collect()}
    assert got.keys() == files.keys()
    seen = set()
    for name in sorted(files):
        seen |= files[name]
        assert got[name] == (pytest.approx(len(files[name]), rel=0.05), pytest.approx(len(seen), rel=0.05))
