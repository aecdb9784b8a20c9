"""Jobs: ``job(spark, data_dir) -> DataFrame`` over the tables of a data folder.

``data_dir`` holds one Parquet table per input (``doc_files``,
``parsed_docs``, ``chunk_vectors``, ``questions``, ``agent_requests``,
``agent_items``, ``eval_cases``). Jobs that persist stages write them under
the session's shared folder (``spark.checkpoint.dir``).
"""
