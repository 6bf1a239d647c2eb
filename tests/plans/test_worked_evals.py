"""Test evaluation jobs against hand-computed expected results. All chat turns are synthetic."""

import pytest

from runloom.plans import evals
from tests.plans.test_evals import make_event
from tests.plans.test_worked_examples import make_numbered_rows, make_runs
from tests.support import collect_sorted


def make_eval_log(*events):
    return make_numbered_rows("line_no", "line", *zip(events), run_id="run") * 2


@pytest.fixture
def registry():
    args = {
        "samples_jsonl": "s.jsonl",
        "few_shot": "none.jsonl",
        "notes": "N.JSONL",
        "n": 3,
    }
    body = {
        "sums": {"id": "sums.dev"},
        "sums.dev": {"args": args},
        "alias": {"id": "sums"},
        "lost": {"id": "gone"},
    }
    return {
        "config_files": [
            {"path": "evals/math.yaml", "kind": "eval_registry", "body": body}
        ],
        "sample_lines": [
            {"path": "s.jsonl", "line_no": line_no} for line_no in (9, 2, 5)
        ],
    }


def test_conversation_markdown(spark, tables):
    turns = [
        (1, 2, "user", "*b* "),
        (1, 2, "user", "*b* "),
        (1, 0, None, None),
        (2, None, "user", "x"),
    ]
    input_dir = tables(
        conversations=[
            dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns
        ]
    )
    assert collect_sorted(evals.conversation_markdown(spark, input_dir)) == [
        (1, "# \n\n\n# user\n*b* \n\n")
    ]


def test_chat_template_prompts(spark, tables):
    turns = [("system", "S"), ("user", " Q"), ("tool", "T"), ("assistant", None)]
    inputs = [
        [{"role": role, "content": content} for role, content in turns],
        [],
        ["text"],
    ]
    input_dir = tables(
        sample_lines=make_numbered_rows("line_no", "input", *zip(inputs), path="p")
    )
    expected_prompt = "[INST] <<SYS>>\nS\n<</SYS>>\n Q [/INST]\n </s><s>[INST]\n"
    assert collect_sorted(evals.chat_template_prompts(spark, input_dir)) == [
        ("p", 0, expected_prompt, 1),
        ("p", 1, "", 0),
    ]


def test_eval_dataset_files(spark, tables, registry):
    assert collect_sorted(
        evals.eval_dataset_files(spark, tables(**registry)).drop("registry_path")
    ) == [
        ("sums", "few_shot", "sums.dev", "none.jsonl", 0),
        ("sums", "samples_jsonl", "sums.dev", "s.jsonl", 3),
    ]


def test_sample_limit(spark, tables, registry):
    run_configs = {
        run_id: {"eval": "sums", "max_samples": limit}
        for run_id, limit in (("all", 0), ("two", 2))
    }
    samples_df = evals.sample_limit(
        spark,
        tables(
            runs=make_runs("llm_eval", stem={"eval": "math"}, **run_configs), **registry
        ),
    )
    assert collect_sorted(samples_df.drop("path")) == [
        ("all", 2, 1),
        ("all", 5, 2),
        ("all", 9, 3),
        ("two", 2, 1),
        ("two", 5, 2),
    ]


def test_eval_graded_transcripts(spark, tables):
    log = make_eval_log(
        make_event(
            "a", "sampling", prompt=[{"role": "user"}], sampled=["x", None, "y"]
        ),
        make_event("a", "match", correct=None),
        make_event("a", "metrics", choice="y"),
        make_event("b", "sampling", prompt="plain"),
        make_event("b", "match", correct=True),
        make_event("c", "match", correct=True),
    )
    assert collect_sorted(
        evals.eval_graded_transcripts(spark, tables(eval_log=log)).drop("run_id")
    ) == [
        ("a", False, (("user", None, None), ("assistant", "x\ny", False))),
        ("b", True, ()),
    ]


def test_eval_grading_levels(spark, tables):
    log = make_eval_log(
        *(
            make_event(sample_id, "sampling", sampled=[f"{i}"], usage_total_tokens=i)
            for i, sample_id in enumerate("abaaa")
        )
    )
    assert collect_sorted(
        evals.eval_grading_levels(spark, tables(eval_log=log)).drop("run_id")
    ) == [
        ("a", 4, ("0",), 0, ("2",), 2, ("3",), 3),
        ("b", 1, ("1",), 1, None, None, None, None),
    ]


def test_eval_payload_leaves(spark, tables):
    log = make_eval_log(
        make_event(
            "a",
            "other",
            a={"b": 1, "c": {}, "d": [{"e": 1}, 2]},
            flag=False,
            none=None,
            **{"a.b": "é"},
        )
    )
    assert collect_sorted(
        evals.eval_payload_leaves(spark, tables(eval_log=log)).drop("run_id", "line_no")
    ) == [
        ("a.b", "string", "é", None, None),
        ("a.d", "array", None, None, 2),
        ("flag", "boolean", "false", None, None),
        ("none", "null", None, None, None),
    ]
