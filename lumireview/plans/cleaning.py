"""Jobs that stage and clean the raw review and catalogue records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumireview import session
from lumireview.operators import cleaning
from lumireview.plans import inputs
from lumireview.plans.duckdb_sql import (
    CLEANED_REVIEWS_CTE,
    PRODUCTS_CTE,
    san,
    with_ctes,
)
from lumireview.sources.csv_files import read_catalogue_csv, read_review_csvs, review_records
from lumireview.sources.delimited import read_tsv, write_tsv
from lumireview.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def stage_review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review records as load-safe staging text: 21 sanitised string fields, NULL as ''."""
    return cleaning.stage_review_records(inputs.raw_reviews(spark, tables_dir))


STAGE_REVIEW_RECORDS_SQL = "SELECT " + ", ".join(
    f"coalesce({san(f'CAST({c} AS VARCHAR)')}, '') AS {c}" for c in cleaning.REVIEW_STAGING_COLUMNS
) + " FROM review_records"


def stage_catalogue_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue records as load-safe staging text: 27 sanitised string columns, NULL as ''."""
    return cleaning.stage_catalogue_records(inputs.raw_catalogue(spark, tables_dir))


STAGE_CATALOGUE_RECORDS_SQL = "SELECT " + ", ".join(
    f"coalesce({san(c)}, '') AS {c}" for c in cleaning.CATALOGUE_COLUMNS
) + " FROM catalogue_records"


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed cleaned review table with gap-free review_id."""
    return inputs.reviews(spark, tables_dir)


CLEAN_REVIEWS_SQL = with_ctes(CLEANED_REVIEWS_CTE, body="SELECT * FROM cleaned_reviews")


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed 18-column product table."""
    return inputs.products(spark, tables_dir)


CLEAN_PRODUCTS_SQL = with_ctes(PRODUCTS_CTE, body="SELECT * FROM product_info")


def explode_ingredient_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ingredient mention of each skincare product."""
    return inputs.terms(spark, tables_dir)


def stage_review_files(spark: SparkSession, csv_paths: str | list[str], output_dir: str) -> int:
    """Stage raw review CSV files: read by header name, sanitise, write staging text.

    Replaces what ``output_dir`` held and returns the number of records written.
    """
    return write_tsv(cleaning.stage_review_records(read_review_csvs(spark, csv_paths)), output_dir)


def stage_catalogue_file(spark: SparkSession, csv_path: str, output_dir: str) -> int:
    """Stage the product CSV file the same way; returns the number of records written."""
    return write_tsv(cleaning.stage_catalogue_records(read_catalogue_csv(spark, csv_path)), output_dir)


def read_review_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all raw review CSV files, columns matched by header name, cells kept exactly."""
    return review_records(read_table(spark, tables_dir, "review_csv_files"))


def clean_staged_reviews(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The cleaned review table from staging text; records are numbered in their files' order."""
    staged = read_tsv(spark, staging_dir, list(cleaning.REVIEW_STAGING_COLUMNS))
    number = F.col("source_row_number").cast("long")  # text would put record 10 before record 9
    return cleaning.clean_reviews(staged.withColumn("source_row_number", number))


def load_review_csv_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take raw review CSV files to the cleaned review table, by way of staging text.

    ``output_dir`` (by default a new folder under the shared one) gets ``staged_reviews`` and
    ``cleaned_reviews``; what these held is replaced. The log reports the number of staged records.
    """
    folder = output_dir or session.new_work_dir(spark, "review-files")
    records = cleaning.stage_review_records(read_review_csv_files(spark, tables_dir))
    written = write_tsv(records, f"{folder}/staged_reviews")
    cleaned = write_table(clean_staged_reviews(spark, f"{folder}/staged_reviews"), f"{folder}/cleaned_reviews")
    log.info("%d records staged in %s", written, folder)
    return cleaned
