"""docweave: document retrieval and grounded question answering as Spark jobs.

The package turns a landing folder of files into a chunk table, embeds and
indexes the chunks as plain Parquet tables, and answers whole tables or
streams of questions with top-k similarity joins, prompt assembly, batch
generation, tool-calling agent rounds and evaluation.

Layout:

* ``sources``    readers and writers for landing files, parser output and tables
* ``functions``  column expressions (text tests, formatting, vector math) and
                 the small per-row helpers (splitter, hashing embedder)
* ``operators``  DataFrame-to-DataFrame operators
* ``plans``      jobs of the form ``job(spark, data_dir) -> DataFrame`` that
                 read the input tables of a data folder and run the operators
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
