"""Edge cases of the result rules, on small rows built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from lumireview.operators import cleaning, documents, profiling
from tests.conftest import data_root
from tests.fixtures import review_records


def test_duplicates_with_nulls_group_together(spark):
    # Made-up reviews: three identical records full of blanks, and one that differs in case.
    rows = [dict(source_file="f.csv", source_row_number=i, product_id="P1", rating="4") for i in (1, 2, 3)]
    rows.append(dict(source_file="f.csv", source_row_number=4, product_id="P1", rating="4", skin_tone="Fair"))
    reviews = cleaning.clean_reviews(review_records(spark, rows))
    assert profiling.exact_duplicate_review_rows(reviews).first()[0] == 2


def test_export_line_reasons(spark):
    good = ["7", "P1", "Name", "Brand", "Skincare", "Masks", "\\N", "10.5", "4.5", "1", "0.25",
            "3", "1", "2", "2023-01-31", "café text", "", "fair", "blue", "dry", "\\N"]
    def line(values):
        return "\t".join(values)
    cases = {
        1: line(good),
        2: line(good[:20]),
        3: line(good + ["extra"]),
        4: line(["\\N"] + good[1:]),
        5: line(good[:8] + ["NaN"] + good[9:]),
        6: line(good[:14] + ["2023-02-30"] + good[15:]),
        7: line(good[:14] + ["2021/05/06"] + good[15:]),
        8: line(good[:11] + [""] + good[12:]),
    }
    # Made-up export lines covering each refusal rule.
    lines = spark.createDataFrame(
        [("000000_0", n, text) for n, text in cases.items()], "file_name string, line_number bigint, line string"
    )
    decoded = documents.decode_export_lines(lines)
    reasons = {r.line_number: r.reason for r in decoded.collect()}
    assert reasons == {1: None, 2: "field_count", 3: "field_count", 4: "missing_id", 5: "bad_number",
                       6: "bad_date", 7: "bad_date", 8: None}
    docs = {r.review_id: r for r in documents.accepted_documents(decoded).collect()}
    assert docs[7].rating == 4 and docs[7].price_usd == 10.5 and docs[7].tertiary_category is None
    assert docs[7].review_text == "café text" and docs[7].review_title is None
    assert str(docs[7].submission_time) == "2023-01-31"
    feedback = [r.total_feedback_count for r in documents.accepted_documents(decoded).collect()]
    assert sorted(feedback) == [0, 3]


def test_refresh_writes_all_steps(spark, scratch_dir):
    from lumireview.plans.refresh import end_to_end_refresh

    summary = end_to_end_refresh(spark, str(data_root() / "sf0.001"), output_dir=f"{scratch_dir}/out")
    rows = {r.output: r.row_count for r in summary.collect()}
    assert rows["cleaned_reviews"] > 0 and rows["search/document_count"] == 1
    assert rows["bulk/accepted_documents"] + rows["bulk/rejected_lines"] == spark.read.parquet(
        str(data_root() / "sf0.001" / "export_lines.parquet")
    ).count()
    stage = spark.read.parquet(f"{scratch_dir}/out/validate/stage_counts")
    assert stage.where(F.col("stage") == "review_documents").first().row_count == rows["review_documents"]
