"""Small hand-made raw tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lumireview.operators.cleaning import CATALOGUE_COLUMNS

REVIEW_RECORD_COLUMNS = (
    "source_file", "source_row_number", "file_modified_at", "loaded_index", "unnamed_index",
    "rating", "is_recommended", "helpfulness", "total_feedback_count",
    "total_neg_feedback_count", "total_pos_feedback_count", "submission_time", "review_text",
    "review_title", "skin_tone", "eye_color", "skin_type", "hair_color", "product_id",
    "product_name", "brand_name", "price_usd",
)
REVIEW_RECORD_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'source_row_number' else 'timestamp_ntz' if c == 'file_modified_at' else 'string'}"
    for c in REVIEW_RECORD_COLUMNS
)
CATALOGUE_SCHEMA = ", ".join(f"{c} string" for c in CATALOGUE_COLUMNS)


def review_records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw review records; unspecified fields are blank."""
    arrived = dt.datetime(2024, 8, 1)
    full = []
    for r in rows:
        record = {c: "" for c in REVIEW_RECORD_COLUMNS}
        record["file_modified_at"] = arrived
        record.update(r)
        full.append(tuple(record[c] for c in REVIEW_RECORD_COLUMNS))
    return spark.createDataFrame(full, REVIEW_RECORD_SCHEMA)


def catalogue_records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for r in rows:
        record = {c: "" for c in CATALOGUE_COLUMNS}
        record.update(r)
        full.append(tuple(record[c] for c in CATALOGUE_COLUMNS))
    return spark.createDataFrame(full, CATALOGUE_SCHEMA)


def worked_catalogue(spark: SparkSession) -> DataFrame:
    return catalogue_records(
        spark,
        [
            dict(product_id="P1", brand_name="Aster", primary_category="Skincare",
                 secondary_category="Moisturizers",
                 ingredients="['Water, Glycerin, 1,2-Hexanediol, water']"),
            dict(product_id="P2", brand_name="Birch", primary_category="Skincare",
                 secondary_category="Lip Balms & Treatments"),
            dict(product_id="P3", brand_name="Aster", primary_category="Makeup",
                 secondary_category="Lip", ingredients="['Mica']"),
        ],
    )


def worked_reviews(spark: SparkSession) -> DataFrame:
    a, b = "reviews_10_masked.csv", "reviews_2_masked.csv"
    return review_records(
        spark,
        [
            dict(source_file=a, source_row_number=1, product_id="P1", rating="5.0",
                 is_recommended="1.0", total_feedback_count="4", total_neg_feedback_count="1",
                 total_pos_feedback_count="3", submission_time="2023-01-05", skin_type=" Dry ",
                 review_text="Sensitive skin, no irritation"),
            dict(source_file=a, source_row_number=2, product_id="", rating="3",
                 is_recommended="1", total_feedback_count="0", total_neg_feedback_count="0",
                 total_pos_feedback_count="0", submission_time="2023-01-06", skin_type="oily",
                 review_text="Fine"),
            dict(source_file=a, source_row_number=3, product_id="P1", rating="4.9",
                 is_recommended="0.0", submission_time="2023-01-02", review_text="Dry skin"),
            dict(source_file=b, source_row_number=1, product_id="P9", rating="1",
                 is_recommended="1", total_feedback_count="0", total_neg_feedback_count="0",
                 total_pos_feedback_count="0", submission_time="2022-12-31", skin_type="oily",
                 review_text="Bad"),
            dict(source_file=b, source_row_number=2, product_id="P2", rating="5",
                 total_feedback_count="0", total_neg_feedback_count="0",
                 total_pos_feedback_count="0", submission_time="2023-02-01", skin_type="dry",
                 review_text="A great cream"),
            dict(source_file=b, source_row_number=3, product_id="P1", rating="2",
                 is_recommended="0", total_feedback_count="2", total_neg_feedback_count="2",
                 total_pos_feedback_count="0", submission_time="2023-01-09", skin_type="DRY",
                 review_text="Skin, skin: love this cream. Great"),
        ],
    )
