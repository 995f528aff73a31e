"""Review documents: the review-catalogue join, export decoding and the document store.

Two document shapes exist. The export keeps every (review, catalogue row) pair, as the
tab-separated export does. The searchable store keeps one document per review_id, taking the
product fields from a single chosen catalogue row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumireview.functions.cells import is_bad_number, lenient_double, lenient_int, lenient_long

# The 21 document fields in export order.
DOCUMENT_COLUMNS = (
    "review_id", "product_id", "product_name", "brand_name", "primary_category",
    "secondary_category", "tertiary_category", "price_usd", "rating", "is_recommended",
    "helpfulness", "total_feedback_count", "total_neg_feedback_count", "total_pos_feedback_count",
    "submission_time", "review_text", "review_title", "skin_tone", "eye_color", "skin_type",
    "hair_color",
)
PRODUCT_FIELDS = (
    "product_name", "brand_name", "primary_category", "secondary_category", "tertiary_category",
    "price_usd",
)
INT_FIELDS = (
    "rating", "is_recommended", "total_feedback_count", "total_neg_feedback_count",
    "total_pos_feedback_count",
)
DOUBLE_FIELDS = ("price_usd", "helpfulness")
FEEDBACK_FIELDS = ("total_feedback_count", "total_neg_feedback_count", "total_pos_feedback_count")

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.LongType() if name == "review_id"
            else T.IntegerType() if name in INT_FIELDS
            else T.DoubleType() if name in DOUBLE_FIELDS
            else T.DateType() if name == "submission_time"
            else T.StringType(),
        )
        for name in DOCUMENT_COLUMNS
    ]
)

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(c: Column) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else NULL."""
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def review_documents(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every (review, catalogue row) pair with equal product_id, in export field order."""
    joined = reviews.join(products.select("product_id", *PRODUCT_FIELDS), "product_id")
    return joined.select(*DOCUMENT_COLUMNS)


def chosen_catalogue_rows(products: DataFrame) -> DataFrame:
    """One catalogue row per product_id: most loves, then highest price, then smallest name.

    NULLs sort last in every key; the remaining columns only make the choice deterministic.
    A product id has few catalogue rows, so the window partitions stay small.
    """
    order = [
        F.col("loves_count").desc_nulls_last(),
        F.col("price_usd").desc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in products.columns if c != "product_id"]
    w = Window.partitionBy("product_id").orderBy(*order)
    return products.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def ordered_review_documents(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """As ``review_documents``, with a review's preferred catalogue row last in its partition.

    The join leaves all rows of a review in one task, so sorting there is enough. Whoever loads the
    documents in this order and lets the last one win ends up with the chosen catalogue rows.
    """
    fields = products.select("product_id", "loves_count", *PRODUCT_FIELDS)
    preference = [F.col(c).asc_nulls_first() for c in ("loves_count", "price_usd")] + [
        F.col(c).desc_nulls_first() for c in PRODUCT_FIELDS if c != "price_usd"
    ]
    joined = reviews.join(fields, "product_id").sortWithinPartitions("review_id", *preference)
    return joined.select(*DOCUMENT_COLUMNS)


def search_documents(reviews: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The searchable store: one document per reviewed, catalogued review_id.

    Given reviews without review_id (for facets that never need it), the documents come
    without it too, which spares the numbering shuffle. Columns of the reviews named in ``keep``
    are passed through.
    """
    chosen = chosen_catalogue_rows(products).select("product_id", *PRODUCT_FIELDS)
    joined = reviews.join(chosen, "product_id")
    return joined.select(*[c for c in DOCUMENT_COLUMNS if c in joined.columns], *keep)


def _field(parts: Column, i: int) -> Column:
    value = F.get(parts, i)
    return F.when(~value.isin("", "\\N"), value)


def decode_export_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split export lines on tab and decode each field, keeping a rejection reason.

    The result has the 21 typed document fields (feedback counts defaulting to 0) plus
    ``reason``: NULL for an accepted line, otherwise the first failed rule of 'field_count',
    'missing_id', 'bad_number' or 'bad_date'.
    """
    parts = F.split(F.col(line_col), "\t", -1)
    raw = {name: _field(parts, i) for i, name in enumerate(DOCUMENT_COLUMNS)}
    numeric = ("review_id",) + INT_FIELDS + DOUBLE_FIELDS
    bad_number = None
    for name in numeric:
        cond = is_bad_number(F.trim(raw[name]))
        bad_number = cond if bad_number is None else (bad_number | cond)
    date_text = raw["submission_time"]
    reason = (
        F.when(F.size(parts) != len(DOCUMENT_COLUMNS), F.lit("field_count"))
        .when(raw["review_id"].isNull(), F.lit("missing_id"))
        .when(bad_number | lenient_long(F.trim(raw["review_id"])).isNull(), F.lit("bad_number"))
        .when(
            F.exists(
                F.array(*[F.trim(raw[n]) for n in INT_FIELDS]),
                lambda v: v.isNotNull() & lenient_int(v).isNull(),
            ),
            F.lit("bad_number"),
        )
        .when(date_text.isNotNull() & strict_date(date_text).isNull(), F.lit("bad_date"))
    )
    typed = []
    for name in DOCUMENT_COLUMNS:
        value = raw[name]
        if name == "review_id":
            value = lenient_long(F.trim(value)).cast("bigint")
        elif name in INT_FIELDS:
            value = lenient_int(F.trim(value))
            if name in FEEDBACK_FIELDS:
                value = F.coalesce(value, F.lit(0))
        elif name in DOUBLE_FIELDS:
            value = lenient_double(F.trim(value))
        elif name == "submission_time":
            value = strict_date(value)
        typed.append(value.alias(name))
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, *typed, reason.alias("reason"))


def accepted_documents(decoded: DataFrame) -> DataFrame:
    """Export lines that become documents, in the 21-field document shape."""
    return decoded.where(F.col("reason").isNull()).select(*DOCUMENT_COLUMNS)


def rejected_lines(decoded: DataFrame, keys: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """Refused export lines with the first reason they fail."""
    return decoded.where(F.col("reason").isNotNull()).select(*keys, "reason")


BULK_PARSE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in DOCUMENT_COLUMNS])
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def paired_bulk_documents(bulk: DataFrame) -> DataFrame:
    """Pair each action line with the next line of its chunk and parse the document.

    An action line is a JSON object carrying ``index._id``; it pairs with line_number + 1 of
    the same chunk, found by an equi-join on (chunk_file, line_number), so no chunk has to fit
    in one task. A trailing action line without a following line is dropped. The result has
    chunk_file, line_number (of the document line), the typed document and ``accepted``.
    """
    actions = bulk.select(
        "chunk_file",
        (F.col("line_number") + 1).alias("line_number"),
        F.get_json_object("line", "$.index._id").alias("_id"),
    ).where(F.col("_id").isNotNull())
    paired = actions.join(bulk, ["chunk_file", "line_number"])
    # The parser alone lets text after the object pass. Within an array and within another object, such
    # a line breaks the outer value or adds an element.
    alone = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), T.ArrayType(BULK_PARSE_SCHEMA), STRICT_JSON)
    inside = F.from_json(
        F.concat(F.lit('{"d":'), "line", F.lit("}")),
        "d struct<review_id: string>, broken string",
        STRICT_JSON | {"columnNameOfCorruptRecord": "broken"},
    )
    parsed = paired.withColumns({"_docs": alone, "_inside": inside})
    parsed = parsed.withColumn("_doc", F.get("_docs", F.lit(0)))
    is_object = F.coalesce(
        F.col("line").rlike(r"^\s*\{")
        & (F.size("_docs") == 1)
        & F.col("_doc").isNotNull()
        & F.col("_inside.d").isNotNull()
        & F.col("_inside.broken").isNull(),
        F.lit(False),
    )
    date_text = F.col("_doc.submission_time")
    fields = []
    for name in DOCUMENT_COLUMNS:
        text = F.col(f"_doc.{name}")
        if name == "review_id":
            value = lenient_long(F.trim(F.col("_id"))).cast("bigint")
        elif name in INT_FIELDS:
            value = lenient_int(text)
        elif name in DOUBLE_FIELDS:
            value = lenient_double(text)
        elif name == "submission_time":
            value = strict_date(text)
        else:
            value = text
        fields.append(value.alias(name))
    accepted = is_object & (date_text.isNull() | strict_date(date_text).isNotNull())
    return parsed.select("chunk_file", "line_number", *fields, accepted.alias("accepted"))


def latest_documents(versions: DataFrame, order_cols: tuple[str, ...] = ("chunk_file", "line_number")) -> DataFrame:
    """Keep the last accepted version of each review_id in read order (upsert by id)."""
    ordering = F.struct(*order_cols)
    return (
        versions.where(F.col("accepted") & F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.max_by(F.struct(*DOCUMENT_COLUMNS), ordering).alias("_doc"))
        .select("_doc.*")
    )


def bulk_rejections(paired: DataFrame) -> DataFrame:
    """Bulk document lines that were refused, by chunk_file and line_number."""
    return paired.where(~F.col("accepted")).select("chunk_file", "line_number", "review_id")

