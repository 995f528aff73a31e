"""What each load changes in the document store, version by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumireview.operators.documents import DOCUMENT_COLUMNS

COMPARED_FIELDS = tuple(sorted(c for c in DOCUMENT_COLUMNS if c != "review_id"))


def with_stored(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Versions of a load, preceded by the documents of an existing store.

    Stored documents get an empty ``chunk_file``, which comes before every file name.
    """
    earlier = stored.select(
        F.lit("").alias("chunk_file"), F.lit(0).alias("line_number"), *DOCUMENT_COLUMNS, F.lit(True).alias("accepted")
    )
    return earlier.unionByName(versions)


def change_log(versions: DataFrame) -> DataFrame:
    """One row for each accepted version: whether it is new, changed or the same, and which fields differ.

    A version is compared with the accepted one just before it in read order (``chunk_file``, then
    ``line_number``). Documents that ``with_stored`` put first are compared with, but have no row. A
    document may have very many versions, so they are ordered within each chunk, and only the last
    version of each chunk is handed on to the next chunk that holds the document.
    """
    fields = F.struct(*COMPARED_FIELDS)
    accepted = versions.where("accepted and review_id is not null").select(
        "review_id", "chunk_file", "line_number", fields.alias("fields")
    )
    part = ["review_id", "chunk_file"]
    last = accepted.groupBy(*part).agg(F.max_by("fields", "line_number").alias("last"))
    chunks = Window.partitionBy("review_id").orderBy("chunk_file")
    carried = last.select(*part, F.lag("last").over(chunks).alias("carried"))
    lines = Window.partitionBy(*part).orderBy("line_number")
    compared = (
        accepted.withColumn("within", F.lag("fields").over(lines))
        .join(carried, part)
        .withColumn("earlier", F.coalesce("within", "carried"))
        .where("chunk_file <> ''")
    )
    differing = F.array_compact(
        F.array(
            *[F.when(~F.col(f"fields.{c}").eqNullSafe(F.col(f"earlier.{c}")), F.lit(c)) for c in COMPARED_FIELDS]
        )
    )
    is_new = F.col("earlier").isNull()
    listed = F.when(is_new, F.array().cast("array<string>")).otherwise(differing)
    return compared.withColumn("changed_fields", listed).select(
        "chunk_file",
        "line_number",
        "review_id",
        F.when(is_new, "new").when(F.size("changed_fields") > 0, "changed").otherwise("same").alias("change"),
        "changed_fields",
    )
