"""Preparation of language-model training data: filtering, de-duplication,
scanning, archiving, search and packing of whole corpora as Spark jobs."""
