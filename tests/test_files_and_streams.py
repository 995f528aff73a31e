"""Round trips of the file formats and restart behaviour of the streaming jobs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lumireview.operators import cleaning, documents, textindex
from lumireview.streaming import index, ingest
from tests.conftest import data_root
from tests.fixtures import REVIEW_RECORD_COLUMNS, review_records


def test_accepted_plus_rejected_is_every_line(spark):
    for folder in ("sf0.01", "odd"):
        lines = spark.read.parquet(str(data_root() / folder / "export_lines.parquet"))
        decoded = documents.decode_export_lines(lines)
        accepted = documents.accepted_documents(decoded).count()
        rejected = documents.rejected_lines(decoded).count()
        assert accepted + rejected == lines.count()


def test_review_ingest_survives_restart(spark, scratch_dir):
    raw = spark.read.parquet(str(data_root() / "sf0.001" / "review_records.parquet"))
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    landing = f"{scratch_dir}/landing"
    # First half of the files arrive, the job runs and stops; then the rest arrive.
    raw.where(F.col("source_file").isin(files[: len(files) // 2])).write.partitionBy(
        "source_file"
    ).parquet(landing)
    args = (landing, f"{scratch_dir}/store", f"{scratch_dir}/ckpt", raw.schema)
    ingest.start_review_ingest(spark, *args).awaitTermination()
    raw.where(~F.col("source_file").isin(files[: len(files) // 2])).write.mode("append").partitionBy(
        "source_file"
    ).parquet(landing)
    ingest.start_review_ingest(spark, *args).awaitTermination()
    ingest.start_review_ingest(spark, *args).awaitTermination()
    got = ingest.current_reviews(spark, f"{scratch_dir}/store")
    expected = cleaning.cleaned_review_rows(raw).dropDuplicates(["source_file", "source_row_number"])
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_document_upsert_stream_equals_batch(spark, scratch_dir):
    bulk = spark.read.parquet(str(data_root() / "odd" / "bulk_lines.parquet"))
    bulk.repartition("chunk_file").write.partitionBy("chunk_file").parquet(f"{scratch_dir}/landing")
    ingest.start_document_upsert(
        spark, f"{scratch_dir}/landing", f"{scratch_dir}/store", f"{scratch_dir}/ckpt", bulk.schema,
    ).awaitTermination()
    streamed = ingest.current_documents(spark, f"{scratch_dir}/store")
    batch = documents.latest_documents(documents.paired_bulk_documents(bulk))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_skin_type_counts_in_any_order(spark, scratch_dir):
    """Files land newest first, one of them again 60 days later; each record counts once."""
    raw = spark.read.parquet(str(data_root() / "odd" / "review_records.parquet"))
    files = raw.groupBy("source_file").agg(F.max("file_modified_at").alias("at")).orderBy(F.desc("at"))
    names = [r.source_file for r in files.collect()]
    landed = [raw.where(F.col("source_file") == name) for name in names]
    late = F.col("file_modified_at") + F.expr("interval 60 days")
    for rows in [*landed, landed[-1].withColumn("file_modified_at", late)]:
        rows.write.mode("append").parquet(f"{scratch_dir}/landing")
        ingest.start_skin_type_counts(
            spark, f"{scratch_dir}/landing", f"{scratch_dir}/store", f"{scratch_dir}/counts",
            f"{scratch_dir}/ckpt", raw.schema,
        ).awaitTermination()
    got = {r.skin_type: r.review_count for r in ingest.current_skin_type_counts(spark, f"{scratch_dir}/counts").collect()}
    expected = {
        r.skin_type: r["count"]
        for r in cleaning.cleaned_review_rows(raw)
        .dropDuplicates(["source_file", "source_row_number"])
        .groupBy("skin_type").count().collect()
    }
    assert got == expected


def test_fixture_columns_cover_raw_table():
    assert len(REVIEW_RECORD_COLUMNS) == 22


def test_write_table_to_path_replaces_content(spark, scratch_dir):
    from lumireview.sources.tables import write_table

    target = f"{scratch_dir}/cleaned"
    write_table(spark.range(5).toDF("n"), target)
    back = write_table(spark.range(3).toDF("n"), target)
    assert sorted(r.n for r in back.collect()) == [0, 1, 2]


def same_rows(left, right):
    assert left.count() == right.count()
    assert left.exceptAll(right.select(*left.columns)).count() == 0


def test_compacted_review_store_reads_the_same(spark, scratch_dir):
    raw = spark.read.parquet(str(data_root() / "sf0.001" / "review_records.parquet"))
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    args = (landing, store, f"{scratch_dir}/ckpt", raw.schema)
    assert ingest.compact_reviews(spark, store) is None
    raw.where(F.col("source_file").isin(files[:3])).write.partitionBy("source_file").parquet(landing)
    ingest.start_review_ingest(spark, *args).awaitTermination()
    assert ingest.compact_reviews(spark, store) >= 0
    raw.where(~F.col("source_file").isin(files[:3])).write.mode("append").partitionBy("source_file").parquet(landing)
    # A file staged twice arrives again after the snapshot.
    raw.where(F.col("source_file") == files[0]).write.mode("append").partitionBy("source_file").parquet(landing)
    ingest.start_review_ingest(spark, *args).awaitTermination()
    expected = cleaning.cleaned_review_rows(raw).dropDuplicates(["source_file", "source_row_number"])
    same_rows(ingest.current_reviews(spark, store), expected)


@pytest.fixture(scope="module")
def chunks(spark):
    """Bulk lines with their chunk names in order, and the documents they end in."""
    bulk = spark.read.parquet(str(data_root() / "odd" / "bulk_lines.parquet")).cache()
    names = sorted(r[0] for r in bulk.select("chunk_file").distinct().collect())
    return bulk, names, documents.latest_documents(documents.paired_bulk_documents(bulk)).cache()


def test_document_store_survives_stops_and_late_chunks(spark, scratch_dir, chunks, monkeypatch):
    bulk, names, expected = chunks
    store = f"{scratch_dir}/store"
    some = lambda *which: bulk.where(F.col("chunk_file").isin(*which))
    ingest.apply_chunks(some(*names[1:]), store, 0)
    ingest.compact_documents(spark, store)
    ingest.apply_chunks(some(names[0]), store, 1)
    # Compaction stops after its data is written, before it is entered in the log.
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.compact_documents(spark, store)
    same_rows(ingest.current_documents(spark, store), expected)
    for _ in range(2):
        assert ingest.compact_documents(spark, store) == 1
        same_rows(ingest.current_documents(spark, store), expected)
    # The last batch is applied again after the stop, and an old chunk arrives late.
    ingest.apply_chunks(some(names[0]), store, 1)
    ingest.apply_chunks(some(names[-1]), store, 2)
    same_rows(ingest.current_documents(spark, store), expected)
    assert ingest.chunk_audits(spark, store).count() == len(names)


def test_review_index_equals_one_built_once(spark, scratch_dir, chunks):
    bulk, names, expected = chunks
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    once = textindex.TextIndex(expected)
    postings = once.postings.select("review_id", "term", "tf").cache()

    def check():
        same_rows(index.current_postings(spark, store), postings)
        same_rows(index.current_frequencies(spark, store), textindex.document_frequencies(postings))
        lengths = once.lengths.selectExpr("review_id", "greatest(dl, 0) as dl")
        same_rows(index.current_lengths(spark, store), lengths)

    args = (spark, landing, store, f"{scratch_dir}/ckpt", bulk.schema)
    for name in names:  # one batch for each chunk
        bulk.where(F.col("chunk_file") == name).write.mode("append").parquet(landing)
        index.start_review_index(*args).awaitTermination()
    check()
    index.compact_index(spark, store)
    index.index_chunks(bulk.where(F.col("chunk_file") == names[0]), store, len(names))
    check()
