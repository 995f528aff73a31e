"""The whole flow in order, writing every output under one folder.

stage -> clean -> statistics -> export -> bulk conversion -> load -> validation -> facets,
search and heatmap. Cleaned tables and the text index are written once and read back, which
cuts the lineage of every later step and keeps executor loss from recomputing from raw data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumireview.operators import (
    cleaning,
    documents,
    facets,
    ingredients,
    matching,
    matrix,
    profiling,
    rankings,
    significance,
    textindex,
    validation,
)
from lumireview.session import materialize, new_work_dir
from lumireview.sources import bulk as bulk_files
from lumireview.sources.delimited import write_tsv
from lumireview.sources.tables import read_table

BULK_INDEX = "skincare_reviews"


class _Outputs:
    """Writes named outputs below one root and records their row counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[tuple[str, str, str]] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, step: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return it read back (lineage cut at the file)."""
        df.write.mode("overwrite").parquet(self.path(name))
        self.written.append((step, name, "parquet"))
        return self.spark.read.parquet(self.path(name))

    def tables(self, step: str, frames: dict[str, DataFrame], workers: int = 4) -> dict[str, DataFrame]:
        """Write independent outputs as concurrent Spark jobs; small jobs then share the cores."""
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = {name: pool.submit(self.table, step, name, df) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def text(self, step: str, name: str) -> None:
        self.written.append((step, name, "text"))

    def summary(self, workers: int = 8) -> DataFrame:
        """One row per written output with its row count (counted concurrently)."""

        def count(entry: tuple[str, str, str]) -> tuple[str, str, str, int]:
            step, name, kind = entry
            reader = self.spark.read.parquet if kind == "parquet" else self.spark.read.text
            return step, name, self.path(name), reader(self.path(name)).count()

        with ThreadPoolExecutor(max_workers=workers) as pool:
            rows = list(pool.map(count, self.written))
        return self.spark.createDataFrame(
            rows, "step string, output string, path string, row_count bigint"
        )


def end_to_end_refresh(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    expected_documents: int | None = None,
) -> DataFrame:
    """Run every step, replacing all outputs; return (step, output, path, row_count)."""
    out = _Outputs(spark, output_dir or new_work_dir(spark, "refresh"))
    raw_reviews = read_table(spark, tables_dir, "review_records")
    raw_catalogue = read_table(spark, tables_dir, "catalogue_records")

    # Stage: load-safe tab-separated text.
    write_tsv(cleaning.stage_review_records(raw_reviews), out.path("staging/reviews"))
    out.text("stage", "staging/reviews")
    write_tsv(cleaning.stage_catalogue_records(raw_catalogue), out.path("staging/catalogue"))
    out.text("stage", "staging/catalogue")

    # Clean.
    reviews = out.table("clean", "cleaned_reviews", cleaning.clean_reviews(raw_reviews))
    products = out.table("clean", "product_info", cleaning.clean_products(raw_catalogue))
    terms = out.table("clean", "ingredient_terms", cleaning.ingredient_terms(products))
    out.table("clean", "orphan_reviews", profiling.orphan_reviews(reviews, products))

    # Statistics.
    stats = {
        "dataset_profile": profiling.dataset_profile(reviews, products),
        "exact_duplicate_review_rows": profiling.exact_duplicate_review_rows(reviews),
        "rating_distribution": profiling.rating_distribution(reviews),
        "rating_statistics": profiling.rating_statistics(reviews),
        "rating_noise": profiling.rating_noise(reviews),
        "missingness_report": profiling.missingness(reviews),
        "skin_type_distribution": profiling.skin_type_distribution(reviews),
        "top_products_by_reliability": rankings.top_products(reviews, products),
        "top_ingredients_by_products": ingredients.top_ingredients(terms),
        "ingredient_review_stats": ingredients.ingredient_review_stats(terms, reviews),
        "orphan_review_report": profiling.orphan_review_report(reviews, products),
        "duplicate_catalogue_keys": profiling.duplicate_catalogue_keys(products),
    }
    stats["profile_category_stats"] = rankings.profile_category_stats(reviews, products)
    written = out.tables("statistics", {f"statistics/{n}": df for n, df in stats.items()})
    profile = written["statistics/profile_category_stats"]

    # Export: every (review, catalogue row) pair, as a table and as tab-separated text.
    export_docs = out.table("export", "review_documents", documents.review_documents(reviews, products))
    write_tsv(export_docs, out.path("export/documents"), null_marker="\\N")
    out.text("export", "export/documents")

    # Bulk conversion of the received export lines, with rejected lines listed.
    decoded = documents.decode_export_lines(read_table(spark, tables_dir, "export_lines"))
    accepted = out.table("bulk", "bulk/accepted_documents", documents.accepted_documents(decoded))
    out.table("bulk", "bulk/rejected_lines", documents.rejected_lines(decoded))
    bulk_files.write_bulk_chunks(accepted, out.path("bulk/chunks"), BULK_INDEX)
    out.text("bulk", "bulk/chunks")
    written_chunks = spark.read.text(out.path("bulk/chunks")).select(
        F.col("_metadata.file_name").alias("chunk_file")
    )
    validation.require_even_chunks(
        out.table("validate", "bulk/written_chunk_audit", validation.audit_chunks(written_chunks))
    )

    # Load the received chunks into the document store (latest accepted version wins). A chunk with
    # an odd number of lines is set aside before anything is loaded.
    received = read_table(spark, tables_dir, "bulk_lines")
    audit = out.table("load", "load/received_chunk_audit", validation.audit_chunks(received))
    refused = out.table("load", "load/refused_chunks", audit.where("is_odd").select("chunk_file"))
    versions = documents.paired_bulk_documents(received.join(refused, "chunk_file", "left_anti"))
    out.table("load", "load/document_store", documents.latest_documents(versions))
    out.table("load", "load/rejected_documents", documents.bulk_rejections(versions))

    # Validate stage counts.
    counts = out.table(
        "validate", "validate/stage_counts",
        validation.stage_counts(
            {
                "raw_reviews": raw_reviews, "cleaned_reviews": reviews,
                "raw_products": raw_catalogue, "cleaned_products": products,
                "ingredient_terms": terms, "review_documents": export_docs,
            }
        ),
    )
    validation.require_count(counts, "review_documents", expected_documents)

    # Searchable store, text index, facets and searches.
    docs = out.table("search", "search/documents", documents.search_documents(reviews, products))
    index = textindex.TextIndex(docs)
    bucket = facets.rating_bucket().alias("bucket")
    fields = ["rating", "secondary_category"]
    analysed = significance.analysed(docs, bucket, *fields)
    texts = analysed.select("review_id", F.size("terms").alias("dl"), F.col("terms").alias("words"), *fields)
    terms = texts.select("review_id", F.posexplode("words").alias("position", "term"), "dl")
    terms = out.table("search", "search/terms", terms)
    postings = out.table("search", "search/postings", textindex.postings(terms))
    lengths = out.table("search", "search/document_lengths", index.lengths)
    out.table("search", "search/document_frequencies", textindex.document_frequencies(postings))
    title = textindex.TextIndex(docs, "review_title")
    title_postings = out.table("search", "search/title_postings", title.postings)
    out.table("search", "search/title_document_lengths", title.lengths)
    out.table(
        "search", "search/title_document_frequencies",
        textindex.document_frequencies(title_postings),
    )
    reconciliation = out.table(
        "validate", "validate/rating_reconciliation",
        facets.rating_distribution_reconciliation(reviews, docs),
    )
    validation.require_all(reconciliation, "matches", "rating counts of table and documents")
    requests = read_table(spark, tables_dir, "search_requests")
    cohorts = requests.where(F.col("kind") == "cohort").select(F.col("name").alias("cohort"), "query_text")
    asked = matching.Queries(textindex.analyse_queries(cohorts, ["cohort"]), ["cohort"])
    members = texts.select("review_id", *fields, asked.terms_in("words").alias("query_terms"))
    members = materialize(members, "query-documents").where(F.size("query_terms") > 0)
    out.table("search", "search/cohort_tags", matching.match(members, asked))
    counts = matching.count_matches(matching.deal_alike(members, *fields), asked, *fields)
    counts = materialize(facets.cohort_counts(counts), "cohort-counts")
    facet_frames = {
        "document_count": facets.document_count(docs),
        "rating_field_stats": facets.field_stats(docs, "rating"),
        "rating_terms_facet": facets.lowest_keys_facet(docs, "rating", 5),
        "top_brands_facet": facets.top_brands(docs),
        "skin_type_facet": facets.skin_type_facet(docs),
        "rating_bucket_counts": facets.rating_bucket_counts(docs),
        "text_cohort_facets": facets.cohort_facets(counts),
        "bm25_search": textindex.search(docs, postings, lengths, "sensitive skin irritation"),
        "batch_bm25_search": textindex.batch_search(texts, requests.where(F.col("kind") == "search")),
        "significant_terms": significance.bucket_terms(analysed),
    }
    out.tables("search", {f"search/{n}": df for n, df in facet_frames.items()})

    # Heatmap.
    grid = matrix.recommendation_matrix(profile.where(F.col("secondary_category").isNotNull()))
    out.table("heatmap", "heatmap/cells", matrix.heatmap_cells(grid.withColumnRenamed("recommendation_rate", "rate")))
    return out.summary()
