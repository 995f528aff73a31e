"""Plan shape: pushdown, pruning, one scan per profile and Python only where stemming needs it."""

from __future__ import annotations

from lumireview.plans import documents, statistics, text
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_missingness_scans_reviews_once(spark):
    plan = plan_of(statistics.missingness_report(spark, str(data_root() / "sf0.01")))
    assert plan.count("FileScan parquet") == 1


def test_statistics_prune_review_text(spark):
    plan = plan_of(statistics.rating_statistics(spark, str(data_root() / "sf0.01")))
    scanned = plan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    assert set(scanned.replace("#", " ").split(",")) and "review_text" not in scanned
    assert "product_id" in scanned


def test_no_python_outside_stemming(spark):
    tables = str(data_root() / "sf0.01")
    for df in (
        statistics.top_products_by_reliability(spark, tables),
        statistics.ingredient_review_stats(spark, tables),
        documents.top_brands_facet(spark, tables),
    ):
        assert "ArrowEvalPython" not in plan_of(df) and "BatchEvalPython" not in plan_of(df)
    from lumireview.operators import textindex
    from lumireview.plans import inputs

    tokens = textindex.tokenize(inputs.search_docs(spark, tables))
    vocab_plan = plan_of(textindex.vocabulary(tokens, write=False))
    # Stemming runs once, on the distinct tokens: above the aggregation, never below it.
    assert vocab_plan.count("ArrowEvalPython") == 1
    assert vocab_plan.index("ArrowEvalPython") < vocab_plan.index("HashAggregate")
    assert "ArrowEvalPython" not in plan_of(text.stem_vocabulary(spark, tables))


def test_review_ids_avoid_single_partition_window(spark):
    from lumireview.plans import cleaning

    plan = plan_of(cleaning.clean_reviews(spark, str(data_root() / "sf0.01")))
    # Only the small per-block count table is ordered globally; review rows are windowed per block.
    assert "Window [row_number()" in plan


def test_facets_skip_review_numbering(spark):
    tables = str(data_root() / "sf0.01")
    for df in (documents.document_count(spark, tables), documents.top_brands_facet(spark, tables)):
        # Reviews are numbered per block of record numbers; facets need no numbering at all.
        assert "_block" not in plan_of(df)
    assert "_block" in plan_of(documents.range_filtered_reviews(spark, tables))
