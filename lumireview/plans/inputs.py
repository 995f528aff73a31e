"""Shared inputs of the jobs: raw tables and the cleaned tables derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumireview.operators import cleaning, documents
from lumireview.sources.tables import read_table


def raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_records")


def raw_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalogue_records")


def review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews without review_id, for statistics that never need the id."""
    return cleaning.cleaned_review_rows(raw_reviews(spark, tables_dir))


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned review table, review_id included."""
    return cleaning.clean_reviews(raw_reviews(spark, tables_dir))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned product table."""
    return cleaning.clean_products(raw_catalogue(spark, tables_dir))


def terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient mentions of skincare products."""
    return cleaning.ingredient_terms(products(spark, tables_dir))


def search_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searchable review documents: one per catalogued review_id."""
    return documents.search_documents(reviews(spark, tables_dir), products(spark, tables_dir))


def search_doc_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searchable documents without review_id, for facets that only count and average."""
    return documents.search_documents(review_rows(spark, tables_dir), products(spark, tables_dir))


def analysed_docs(
    spark: SparkSession, tables_dir: str, found: dict[str, Column], numbered: bool = True
) -> DataFrame:
    """The searchable documents with columns ``found`` in each review where it is read.

    Whoever needs no more of the text than these columns spares it all shuffles, even the numbering one.
    Without ``numbered``, the documents come without review_id.
    """
    rows = review_rows(spark, tables_dir).withColumns(found)
    rows = cleaning.assign_review_id(rows) if numbered else rows
    return documents.search_documents(rows, products(spark, tables_dir), keep=tuple(found))


def requests(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Search or cohort requests."""
    return read_table(spark, tables_dir, "search_requests").where(F.col("kind") == kind)
