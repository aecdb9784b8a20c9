from docweave.operators import judging
from docweave.plans import generation as jobs


class ShakyJudge:
    """Fails on some prompts, rambles on others, and writes down every call."""

    def __init__(self, log):
        self.log = log

    def generate(self, prompt, max_tokens=0, temperature=0.0):
        with open(self.log, "a") as f:
            f.write(repr(prompt) + "\n")
        if "broken" in prompt:
            raise TimeoutError("no reply")
        if "ramble" in prompt:
            return "One could say yes, or perhaps no."
        if "torn" in prompt:
            return "verdict: yes\n... on reflection, verdict: no"
        return "**Verdict:** No\nfor a reason" if "poor" in prompt else "Yes. It does."


def test_a_failing_and_rambling_judge(spark, tmp_path):
    # made-up answers
    rows = [(1, "q", "fine"), (2, "q", "fine"), (3, "q", "poor"), (4, "q", "broken"), (5, "q", "ramble"), (6, "q", "torn"),
            (7, None, "a"), (8, " \n", "a"), (9, "q", None), (10, "q", "\t"), (11, "Q", "fine")]
    answers = spark.createDataFrame(rows, "answer_id bigint, question string, answer string")
    log = tmp_path / "calls"
    verdicts = judging.judge_answers(answers, ShakyJudge(str(log)), retries=2, backoff=0.0)
    got = {(r.answer_id, r.scorer): r for r in verdicts.collect()}
    assert set(got) == {(i, s) for i in (1, 2, 3, 4, 5, 6, 11) for s in judging.SCORERS}
    assert {i: r.verdict for (i, _), r in got.items()} == {1: "yes", 2: "yes", 3: "no", 4: None, 5: None, 6: None, 11: "yes"}
    assert all((r.error is None) == (r.verdict is not None) for r in got.values())
    assert "no reply" in got[4, "safety"].error
    # 6 distinct pairs and two scorers; only the broken one is tried again
    assert len(log.read_text().splitlines()) == 14
    report = {r.scorer: (r.n_verdicts, r.n_errors, r.yes_share) for r in judging.share_of_yes(verdicts).collect()}
    assert report["safety"] == (4, 3, 0.75)


def test_offline_judge_over_the_log(spark, odd):
    rows = jobs.judge_answers(spark, odd).collect()
    assert rows and {r.verdict for r in rows} == {"yes", "no"}
    assert len({(r.answer_id, r.scorer) for r in rows}) == len(rows)
