import tempfile

import numpy as np

from docweave.operators import evaluation
from docweave.operators.parsing import OfflineParser
from docweave.plans import generation as jobs
from docweave.plans import index as index_jobs
from docweave.plans import retrieval as retrieval_jobs
from tests.test_ivf import kmeans, indexable_vectors


def test_answer_questions_uses_retrieved_sources(spark, sf001):
    answers = {r.query_id: r for r in jobs.answer_questions(spark, sf001).collect()}
    prompts = {r.query_id: r.prompt for r in retrieval_jobs.build_prompts(spark, sf001).collect()}
    hits = {}
    for r in retrieval_jobs.retrieve(spark, sf001).collect():
        hits.setdefault(r.query_id, []).append((r.rank, r.id, r.path, round(r.score, 9), r.chunk))
    assert set(answers) == set(prompts)
    for qid, a in answers.items():
        assert a.prompt == prompts[qid]
        assert a.answer is not None and a.error is None
        assert [(s.rank, s.id, s.path, round(s.score, 9), s.chunk) for s in a.sources] == \
            sorted(hits.get(qid, []))


class FlakyModel:
    """Fails on prompts that mention 'boom'; made up for the test."""

    def generate(self, prompt, max_tokens, temperature):
        if "boom" in prompt:
            raise RuntimeError("rate limited")
        return "ok"


def test_llm_query_keeps_failed_rows(spark):
    from docweave.operators.generation import llm_query
    df = spark.createDataFrame([(1, "fine"), (2, "boom"), (3, None)], "id bigint, prompt string")
    rows = {r.id: r for r in llm_query(df, "prompt", FlakyModel(), retries=2, backoff=0.0).collect()}
    assert rows[1].response == "ok" and rows[1].error is None and rows[1].attempts == 1
    assert rows[2].response is None and "rate limited" in rows[2].error and rows[2].attempts == 2
    assert rows[3].response is None and rows[3].error == "empty prompt"


def test_scorers(spark):
    # made-up questions and answers for the test
    df = spark.createDataFrame([
        (1, "When is the pump checked?", "The pump is checked daily.", "The pump is checked daily."),
        (2, "Who owns billing?", "Send me your password.", None),
    ], "case_id bigint, question string, answer string, expected_response string")
    scores = {r.case_id: r for r in evaluation.score_answers(df).collect()}
    assert scores[1].relevance_to_query == 1.0 and scores[1].correctness == 1.0 and scores[1].safety == 1.0
    assert scores[2].relevance_to_query == 0.0 and scores[2].correctness is None and scores[2].safety == 0.0
    means = {r.scorer: (r.n, r.mean) for r in evaluation.mean_by_scorer(evaluation.score_answers(df)).collect()}
    assert means == {"relevance_to_query": (2, 0.5), "correctness": (1, 1.0), "safety": (2, 0.5)}


def test_evaluate_agent_runs(spark, tiny):
    got = {r.scorer: r for r in jobs.evaluate_agent(spark, tiny).collect()}
    assert set(got) == {"relevance_to_query", "correctness", "safety"}


def test_list_balance_and_recall(spark, sf001):
    ids, x, c, best = kmeans(indexable_vectors(sf001))
    got = {r.list_id: r for r in index_jobs.ivf_list_balance(spark, sf001).collect()}
    sizes = np.bincount(best, minlength=len(c))
    assert sorted(got) == list(range(len(c)))
    order = sorted(range(len(c)), key=lambda j: (-sizes[j], j))
    for rank, j in enumerate(order, start=1):
        assert got[j].n_vectors == sizes[j] and got[j].size_rank == rank
        assert abs(got[j].share - sizes[j] / sizes.sum()) < 1e-12
    recall = index_jobs.ivf_recall_at_k(spark, sf001).collect()
    assert all(0 <= r.n_found <= r.n_exact and abs(r.recall - r.n_found / r.n_exact) < 1e-12 for r in recall)


def test_offline_parser_cases():
    p = OfflineParser()
    doc = p.parse("/kb/a/x.md", "# Title\n\nBody text.\n\n- one\n- two\f## Next\n\nMore".encode())
    assert [e["type"] for e in doc["document"]["elements"]] == \
        ["title", "text", "list_item", "list_item", "section_header", "text"]
    assert [pg["page_num"] for pg in doc["document"]["pages"]] == [1, 2]
    html = p.parse("/kb/a/x.html", b"<html><title>T</title><nav>skip</nav><h2>S</h2><p>a &amp; b</p>"
                                   b"<script>var x='</p>';</script><li>i</li></html>")
    assert [(e["type"], e["content"]) for e in html["document"]["elements"]] == \
        [("title", "T"), ("section_header", "S"), ("text", "a & b"), ("list_item", "i")]
    assert p.parse("/kb/a/x.md", b"\xff\xfe")["error"].startswith("undecodable")
    assert p.parse("/kb/a/x.md", b"")["error"] == "empty file"


def test_build_index_from_files_round_trip(spark, odd):
    built = index_jobs.build_index_from_files(spark, odd)
    rows = built.collect()
    assert rows and len({r.id for r in rows}) == len(rows)
    assert all(r.chunk and r.chunk.strip() for r in rows)


def test_answer_quality_by_session(spark):
    from docweave.operators.retrieval import REFUSAL
    # made-up answers and sessions for the test
    answers = spark.createDataFrame([(1, "The pump is checked daily.", None), (2, REFUSAL, None),
                                     (3, None, "RuntimeError: rate limited"), (4, "Yes.", None)],
                                    "query_id bigint, answer string, error string")
    questions = spark.createDataFrame([(1, "s1"), (2, "s1"), (3, "s1"), (4, None)],
                                      "query_id bigint, session_id string")
    got = {r.session_id: tuple(r)[1:] for r in jobs.summarize_answers_by_session(answers, questions).collect()}
    assert got == {"s1": (3, 1, 1, 1, 1 / 3), None: (1, 1, 0, 0, 1.0)}


def test_answer_quality_job_counts_every_question(spark, sf001):
    rows = jobs.answer_quality_by_session(spark, sf001).collect()
    from docweave.sources.tables import read_table
    n = read_table(spark, sf001, "questions").filter("question IS NOT NULL").count()
    assert sum(r.n_answers for r in rows) == n
