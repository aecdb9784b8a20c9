"""Jobs that build, load and search the inverted-file vector index."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.embedder import EMBEDDER_NAME, embed_text
from docweave.functions.text import has_text
from docweave.functions.vectors import EMBEDDING_DIM, indexable
from docweave.operators import ivf, retrieval, similarity, vectors
from docweave.session import new_run_dir
from docweave.sources.tables import once_per_key, read_table, write_table

# Name recorded for the stored embeddings of the chunk table.
STORED_EMBEDDER = "hosted-embedding-1024"
MANIFEST_SCHEMA = ("embedder string, dim int, n_vectors bigint, n_lists int, build string, "
                   "built_at timestamp")
# Embedders that can embed a question for a saved index, by the name its manifest holds.
EMBEDDERS = {EMBEDDER_NAME: embed_text}


def index_vectors(chunks: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Indexable vectors: one row per id, non-blank text, well-formed
    embedding with a norm above zero: ``(id, vec)``."""
    ok = chunks.filter(has_text("chunk") & indexable("embedding", dim)).select(
        "id", F.col("embedding").alias("vec"))
    return once_per_key(ok, "id")


def train_from(spark: SparkSession, data_dir: str):
    """Indexable vectors written once (k-means reads them every round), and
    the trained centroids with their list sizes."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    path = new_run_dir(spark, "ivf_vectors")
    write_table(index_vectors(chunks), path)
    vecs = spark.read.parquet(path)
    n = vecs.count()
    nlist = vectors.nlist_for(n)
    centroids, sizes = ivf.train(vecs, nlist)
    return chunks, vecs, centroids, sizes


def train_ivf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted-file centroids by spherical k-means, with list sizes."""
    _, _, centroids, sizes = train_from(spark, data_dir)
    return ivf.centroids_frame(spark, centroids, sizes)


def assign_ivf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings: every indexable vector in the list of its best centroid."""
    _, vecs, centroids, _ = train_from(spark, data_dir)
    return ivf.assign(vecs, centroids)


def ivf_list_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly the lists are filled."""
    _, vecs, centroids, _ = train_from(spark, data_dir)
    return ivf.list_balance(ivf.assign(vecs, centroids), len(centroids))


def _ivf_search(spark: SparkSession, data_dir: str, k: int, nprobe: int) -> DataFrame:
    chunks, vecs, centroids, _ = train_from(spark, data_dir)
    postings = ivf.assign(vecs, centroids)
    questions = read_table(spark, data_dir, "questions")
    return ivf.search(retrieval.stored_queries(questions), ivf.centroids_frame(spark, centroids),
                      postings, k, min(nprobe, len(centroids)))


def knn_ivf(spark: SparkSession, data_dir: str, k: int = 4, nprobe: int = 1) -> DataFrame:
    """Inverted-file top-k: each question scored only against its nearest list."""
    return _ivf_search(spark, data_dir, k, nprobe)


def ivf_recall_at_k(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Share of the exact top-k that the one-list IVF search finds, per question."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    questions = read_table(spark, data_dir, "questions")
    exact = retrieval.knn_stored(chunks, questions, k).select("query_id", "id")
    found = _ivf_search(spark, data_dir, k, 1).select("query_id", "id", F.lit(1).alias("hit"))
    return (exact.join(found, ["query_id", "id"], "left")
            .groupBy("query_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_exact"),
                 F.count("hit").cast("int").alias("n_found"))
            .withColumn("recall", F.col("n_found") / F.col("n_exact")))


def approx_knn(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate top-10 by a two-level inverted file; scores are exact
    cosines of the returned pairs."""
    _, vecs, centroids, sizes = train_from(spark, data_dir)
    questions = retrieval.stored_queries(read_table(spark, data_dir, "questions"))
    # only lists that hold vectors are worth probing
    filled = ivf.centroids_frame(spark, centroids, sizes).filter(F.col("size") > 0)
    probes = ivf.probe_two_levels(questions, filled, ivf.n_probes(int((sizes > 0).sum())))
    hits = ivf.search(questions, filled, ivf.assign(vecs, centroids), k, probes=probes)
    return hits.select("query_id", "rank", "id", "score")


def write_index(spark: SparkSession, chunks: DataFrame, out_dir: str, embedder: str,
                dim: int = EMBEDDING_DIM) -> DataFrame:
    """Validate, normalize, train, assign and write an index of ``chunks``
    (one row per id: id, path, chunk, embedding) to ``out_dir``.

    Tables: ``quarantine`` (invalid vectors), ``centroids``, ``postings``
    (dealt out and sorted by list_id, so a list reads as few row groups) and
    ``chunks`` (id, list_id, path, chunk). Every build has a folder of its own
    under ``builds``; its row in ``manifest`` comes last and makes it the
    current one. An interrupted build leaves the index as it was.
    """
    build, index_dir = uuid.uuid4().hex, out_dir
    out_dir = f"{index_dir}/builds/{build}"
    checked = vectors.validate_embeddings(chunks, dim)
    write_table(checked.filter(F.col("status") != "ok"), f"{out_dir}/quarantine")
    ok_ids = checked.filter(F.col("status") == "ok").select("id")
    vecs_path = f"{out_dir}/_vectors"
    write_table(chunks.join(ok_ids, "id", "left_semi").select("id", F.col("embedding").alias("vec")),
                vecs_path)
    vecs = spark.read.parquet(vecs_path)
    n = vecs.count()
    nlist = vectors.nlist_for(n)
    centroids, sizes = ivf.train(vecs, nlist, dim=dim)
    write_table(ivf.centroids_frame(spark, centroids, sizes), f"{out_dir}/centroids")
    postings = (ivf.assign(vecs, centroids, dim)
                .repartitionByRange("list_id", "id").sortWithinPartitions("list_id", "id"))
    write_table(postings, f"{out_dir}/postings")
    lists = spark.read.parquet(f"{out_dir}/postings").select("id", "list_id")
    table = lists.join(chunks.select("id", "path", "chunk"), "id")
    write_table(table, f"{out_dir}/chunks")
    manifest = spark.createDataFrame(
        [(embedder, dim, int(n), int(nlist), build, datetime.now(timezone.utc))], MANIFEST_SCHEMA)
    write_table(manifest.coalesce(1), f"{index_dir}/manifest", mode="append")
    return spark.read.parquet(f"{out_dir}/chunks").select("id", "list_id", "path", "chunk")


def build_vector_index_at(spark: SparkSession, data_dir: str, out_dir: str,
                          embedder: str = STORED_EMBEDDER, dim: int = EMBEDDING_DIM) -> DataFrame:
    """The index of the stored chunk table, written to ``out_dir``."""
    chunks = once_per_key(read_table(spark, data_dir, "chunk_vectors"), "id")
    return write_index(spark, chunks, out_dir, embedder, dim)


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the searchable index; returns the indexed chunks."""
    return build_vector_index_at(spark, data_dir, new_run_dir(spark, "vector_index"))


class IndexMismatchError(ValueError):
    """The index was built with another embedder, or its build did not finish."""


def load_index(spark: SparkSession, index_dir: str, embedder: str = STORED_EMBEDDER,
               dim: int = EMBEDDING_DIM) -> dict[str, DataFrame]:
    """Open the latest finished build of a saved index after checking its manifest."""
    try:
        builds = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{index_dir}/manifest")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise IndexMismatchError(f"no manifest in {index_dir}: no build has finished") from err
    manifest = builds.orderBy(F.desc("built_at"), "build").first()
    if manifest is None:
        raise IndexMismatchError(f"empty manifest in {index_dir}")
    if manifest["embedder"] != embedder or manifest["dim"] != dim:
        raise IndexMismatchError(
            f"index built with {manifest['embedder']} ({manifest['dim']} dims), "
            f"queries use {embedder} ({dim} dims)")
    tables = f"{index_dir}/builds/{manifest['build']}"
    return {
        "manifest": builds.filter(F.col("build") == manifest["build"]),
        "centroids": spark.read.parquet(f"{tables}/centroids"),
        "postings": spark.read.parquet(f"{tables}/postings"),
        "chunks": spark.read.parquet(f"{tables}/chunks"),
    }


def search_index(spark: SparkSession, index_dir: str, questions: DataFrame, embedder: str = EMBEDDER_NAME,
                 k: int = 4, probe_share: float = 0.25, min_probes: int = 16) -> DataFrame:
    """The best ``k`` chunks of a saved index for every question with text.

    Questions are embedded by ``embedder``, which must be the one that the
    index was built with. Each is compared with the ``probe_share`` of lists
    nearest to it, and with ``min_probes`` lists at least, as the hashing
    embedder's vectors cluster weakly: (query_id, rank, id, path, chunk, score).
    """
    index = load_index(spark, index_dir, embedder)
    filled = index["centroids"].filter("size > 0")
    queries = questions.filter(has_text("question")).select(
        "query_id", EMBEDDERS[embedder]("question").alias("vec"))
    n_lists = filled.count()
    nprobe = max(1, min(n_lists, max(min_probes, int(np.ceil(n_lists * probe_share)))))
    hits = ivf.search(queries, filled, index["postings"], k, nprobe)
    return similarity.attach_chunks(hits.drop("list_id"), index["chunks"]).select(
        "query_id", "rank", "id", "path", "chunk", "score")


def search_saved_index(spark: SparkSession, data_dir: str, embedder: str = EMBEDDER_NAME) -> DataFrame:
    """Save an index of all chunk texts with the embedder's name, open it
    again and answer every question from it alone."""
    out = new_run_dir(spark, "saved_index")
    chunks = once_per_key(read_table(spark, data_dir, "chunk_vectors").filter(has_text("chunk")), "id")
    write_table(chunks.select("id", "path", "chunk", EMBEDDERS[embedder]("chunk").alias("embedding")), f"{out}/embedded")
    write_index(spark, spark.read.parquet(f"{out}/embedded"), f"{out}/index", embedder)
    return search_index(spark, f"{out}/index", read_table(spark, data_dir, "questions"), embedder)


def load_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, then open it through its manifest: the indexed chunks."""
    out = new_run_dir(spark, "vector_index")
    build_vector_index_at(spark, data_dir, out)
    index = load_index(spark, out)
    return index["chunks"].select("id", "list_id", "path", "chunk")


def build_index_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole build from landing files: parse (text and HTML with the
    offline parser; PDFs from the hosted parser's output), clean to
    markdown, chunk, assign ids, embed with the offline embedder, then
    validate, normalize, cluster and save the index. Each costly stage is
    written once and read back by the next."""
    from docweave.operators import chunking
    from docweave.operators.parsing import parse_documents
    from docweave.plans.landing import files_table
    from docweave.sources import landing, parsed

    out = new_run_dir(spark, "build_from_files")
    checked = landing.with_checks(files_table(spark, data_dir))
    current = landing.current_versions(checked, extra=["ext", "reason_rank"])
    own = parse_documents(current.filter((F.col("reason_rank") == 0) & (F.col("ext") != "pdf")))
    hosted = parsed.current_parses(read_table(spark, data_dir, "parsed_docs"))
    # an older parse does not stand in for a PDF that has changed since; reparse_backlog lists such files
    pdfs = current.filter((F.col("reason_rank") == 0) & (F.col("ext") == "pdf"))
    fresh = (hosted["path"] == pdfs["path"]) & (hosted["modification_time"] >= pdfs["modification_time"])
    write_table(own.unionByName(hosted.join(pdfs, fresh, "left_semi")), f"{out}/parsed")
    write_table(parsed.clean_markdown(spark.read.parquet(f"{out}/parsed")), f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    chunks = chunking.assign_chunk_ids(
        chunking.drop_blank(chunking.chunk_documents(clean, "clean_markdown_text")))
    write_table(chunks.select("id", "path", "chunk_index", "chunk"), f"{out}/chunks")
    written = spark.read.parquet(f"{out}/chunks")
    chunking.verify_unique_ids(written)
    write_table(vectors.embed_chunks(written).join(written.select("id", "path", "chunk"), "id"),
                f"{out}/embedded")
    return write_index(spark, spark.read.parquet(f"{out}/embedded"), f"{out}/index", EMBEDDER_NAME)
