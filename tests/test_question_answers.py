"""Answers to planner questions: one call per prompt, stored answers reused, failures kept."""

from __future__ import annotations

from demandplan.plans import prompts


def test_answers_are_stored_and_failures_tried_again(spark, scratch_dir):
    # Made-up questions; two of them have the same prompt.
    questions = spark.createDataFrame(
        [(1, "Why?", 1, "p one"), (2, "Why?", 1, "p one"), (3, "When?", 2, "P one"), (4, "How?", 1, "bad")],
        "question_id long, question string, n_products int, prompt string")

    def first(model, prompt):
        if prompt == "bad":
            raise RuntimeError("too long")
        return f" {model}: {prompt} "

    def second(model, prompt):
        return f"second run: {prompt}"

    got = {r["question_id"]: r for r in prompts.question_answer_batch(questions, first, "m", scratch_dir).collect()}
    assert [got[i]["answer"] for i in (1, 2, 3, 4)] == [" m: p one ", " m: p one ", " m: P one ", None]
    assert "too long" in got[4]["error"] and all(got[i]["error"] is None for i in (1, 2, 3))
    again = {r["question_id"]: r for r in prompts.question_answer_batch(questions, second, "m", scratch_dir).collect()}
    assert [again[i]["answer"] for i in (1, 2, 3, 4)] == [" m: p one ", " m: p one ", " m: P one ", "second run: bad"]
    third = prompts.question_answer_batch(questions.filter("question_id = 4"), first, "m", scratch_dir).collect()
    assert third[0]["answer"] == "second run: bad"


def test_prompts_hold_notes_question_and_context_unchanged(spark, sf001):
    rows = prompts.question_answer_prompts(spark, sf001).toPandas().set_index("question_id")
    context = prompts.question_prompts(spark, sf001).toPandas().set_index("question_id")
    assert len(rows) == len(context)
    for i, r in rows.iterrows():
        after = r["prompt"].index(r["question"] or "")
        assert r["prompt"].index(context.loc[i, "context"]) >= after
    notes = prompts.override_notes(spark, sf001).toPandas().set_index("product")["notes"]
    asked = spark.read.parquet(f"{sf001}/planner_questions.parquet").toPandas()
    for r in asked.itertuples():
        if r.product in notes.index:
            assert notes[r.product] in rows.loc[r.question_id, "prompt"]
