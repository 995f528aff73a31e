"""Product-review analytics on Spark DataFrames.

The package cleans raw review and catalogue records, profiles their quality, ranks products and
ingredients, builds review documents with facets, a text index and BM25 search, validates bulk
exports, and keeps tables current from arriving files with Structured Streaming.

Layout:

* ``functions``  column expressions (cell sanitising, lenient numbers, tokens, stemming)
* ``sources``    readers and writers (tables, CSV files, tab-separated export, bulk NDJSON)
* ``operators``  DataFrame-to-DataFrame operators, one module per subject
* ``plans``      jobs that read the raw tables from a folder and return a result DataFrame
* ``streaming``  incremental jobs over arriving files
"""

__version__ = "0.1.0"
