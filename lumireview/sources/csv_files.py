"""Raw CSV review and catalogue files, read by header name.

Review files do not all share one header: some lack columns, some order them differently. The records
of all files come out in one layout, with the file's name and the record's number in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumireview.operators.cleaning import CATALOGUE_COLUMNS, REVIEW_STAGING_COLUMNS
from lumireview.sources.csv_records import parse_csv_files

#: Header names of the two leftover index columns; all others keep their own name.
INDEX_HEADERS = {"": "loaded_index", "Unnamed: 0": "unnamed_index"}
REVIEW_HEADERS = INDEX_HEADERS | {
    name: name
    for name in REVIEW_STAGING_COLUMNS
    if name not in ("source_file", "source_row_number", *INDEX_HEADERS.values())
}


def whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Files with their content as bytes, one row each: file_name and content.

    Names come out as they are stored, with spaces, plus and percent signs. A file can hold up to 2 GB.
    """
    return spark.read.format("binaryFile").load(paths).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"
    )


def review_records(files: DataFrame) -> DataFrame:
    """The 21 staging fields of all records in some review files, given as (file_name, content).

    ``source_file`` is the file's name, ``source_row_number`` the record's number in it, from 1. A column
    that a file lacks is ``''``.
    """
    return parse_csv_files(files, REVIEW_HEADERS)


def read_review_csvs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Review records from CSV files, columns matched by header name."""
    return review_records(whole_files(spark, paths))


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue records from the product CSV: the 27 columns picked by name."""
    columns = {name: name for name in CATALOGUE_COLUMNS}
    return parse_csv_files(whole_files(spark, path), columns).select(*CATALOGUE_COLUMNS)
