"""Model calls survive failed tasks and stopped jobs without being repeated. Prompts and replies are made up."""

from __future__ import annotations

import collections
import os

import pytest

from demandplan.functions.recorded_calls import RecordedCalls
from demandplan.plans import prompts


def sent(log):
    with open(log) as f:
        return collections.Counter(f.read().split("\n")[:-1])


def client_that(log, stop_at=None, fail=()):
    """A model that notes each prompt; its worker process dies at the prompt `stop_at`."""
    def reply(model, prompt):
        if prompt == stop_at:
            os._exit(1)
        with open(log, "a") as f:
            f.write(prompt + "\n")
        if prompt in fail:
            raise RuntimeError(f"no answer to {prompt}")
        return f"{model}: {prompt.upper()} "
    return reply


def test_a_job_stopped_half_way_sends_only_the_rest(spark, scratch_dir):
    names = [f"prompt {k}" for k in range(60)]
    asks = spark.createDataFrame([("m", p) for p in [*names, *names[:9]]], "model string, prompt string")
    log, store = f"{scratch_dir}/sent", f"{scratch_dir}/store"
    with pytest.raises(Exception):
        prompts.answered_prompts(asks, client_that(log, stop_at="prompt 30"), store)
    before = sent(log)
    assert 0 < len(before) < 60
    got = prompts.answered_prompts(asks, client_that(log, fail=["prompt 30"]), store)
    rows = {r.prompt: (r.reply, r.error) for r in got.collect()}
    assert sent(log) == collections.Counter(names)  # each once, over both runs
    assert rows == {p: (None, "no answer to prompt 30") if p == "prompt 30" else (f"m: {p.upper()} ", None) for p in names}
    again = prompts.answered_prompts(asks, client_that(log), store)
    assert {r.error for r in again.collect()} == {None} and got.count() == 60
    assert sent(log) - collections.Counter(names) == {"prompt 30": 1}
    prompts.answered_prompts(asks, client_that(log), store)
    assert sum(sent(log).values()) == 61


def test_a_task_run_again_repeats_neither_replies_nor_failures(scratch_dir):
    log = f"{scratch_dir}/sent"
    for _ in range(2):  # two attempts of one task
        calls = RecordedCalls(client_that(log, fail=["bad"]), f"file://{scratch_dir}/calls", "run 1")
        assert calls("m", "gut ü\n") == "m: GUT Ü\n " and calls("n", "gut ü\n") == "n: GUT Ü\n "
        with pytest.raises(RuntimeError, match="no answer to bad"):
            calls("m", "bad")
    assert sent(log) == {"gut ü": 2, "": 2, "bad": 1}
    with pytest.raises(RuntimeError):
        RecordedCalls(client_that(log, fail=["bad"]), f"{scratch_dir}/calls", "run 2")("m", "bad")
    assert sent(log)["bad"] == 2
