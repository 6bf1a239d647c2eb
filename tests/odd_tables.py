"""Generate small input tables dense with edge cases: nulls, ties, duplicates, hot keys and malformed JSON.

All data, including chat turns and corrupted text, is synthetic. Values are drawn from small pools
so that they collide often.
"""

import base64
import json
import random

from tests.support import at

ABSENT = object()
NAN, INF = float("nan"), float("inf")

TEXTS = [
    "A",
    "",
    " two  words\t\n",
    '<b>&amp;"q"</b>',
    "é😀\u00a0x",
    "%s {1}",
    " ".join("abcdefghijklmnopqrst"),
]
ARTIFACTS = ["t/p/net", "t/p/my net", "t/p/a:b", "t/q/data", "art/p/data"]
LABELS = ["latest", "v0", "v1", "v01", "v3", "best", "Best", ""]
EVALS = ["sums", "sums-meta", "sums.v1", "sums.v12", "math", "broken", "Sums", "empty"]
PARENTS = [b"Run:v1:trial1:p", b"Run:v1:nobody", b"Run:v1:", b"a:b:c:\xff"]
TASKS = ["qa", "QA", "code", "blocked", " qa", "", None]


class FuzzRandom(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def usually(self, value, *alternatives):
        return value if self.random() < 0.8 else self.choice(alternatives)

    def some(self, factory, max_size=4):
        return [factory() for _ in range(self.randint(0, max_size))]

    def setting(self, value):
        return self.usually(value, ABSENT, None, "")

    def switch(self):
        return self.pick(True, False, None, ABSENT)

    def param(self):
        return {
            "name": self.usually("lr", "x", None),
            "value": "1",
            "dist": self.usually("log", None),
        }

    def sweep_id(self):
        return self.usually(f"s{self.pick(0, 1, 2, 3, self.randrange(40))}", "s0", None)

    def served_model(self):
        name = self.pick("m", "M", None)
        version = self.pick("9", "10", "09", "1x", "9" * 10, None)
        return {
            "name": name,
            "version": version,
            "state": self.usually("READY", "ready"),
        }

    def pixels(self):
        return [
            self.usually(255, 256, -1, None),
            *(self.randrange(256) for _ in range(self.usually(783, 0))),
        ]

    def message(self):
        role = self.pick(
            "system",
            "system",
            "user",
            "user",
            "assistant",
            "User",
            "<tool>",
            None,
            ABSENT,
        )
        return drop_absent(role=role, content=self.pick(*TEXTS, None, ABSENT))

    def tree(self, depth, keys=("a", "A", "b", "c")):
        def make_value():
            if depth and self.random() < 0.55:
                return self.tree(depth - 1, keys)
            return self.pick(
                0, -2.5, 1e30, "7", "{}", "", True, False, None, [], [1, {"x": []}]
            )

        return {key: make_value() for key in self.sample(keys, self.randint(0, 3))}

    def reference(self):
        full_ref = f"{self.pick('', 'artifact://')}{self.choice(ARTIFACTS)}:{self.choice(LABELS)}"
        return self.setting(
            self.usually(
                full_ref, "t/p/net", "artifact://artifact://t/p/net:v0", "t/net:v0"
            )
        )

    def damaged(self, value):
        text = json.dumps(value, ensure_ascii=self.pick(True, False))
        return (
            text
            if self.random() < 0.92
            else self.pick(text[:-1], text + text, text + " x", "", "null", "[3]")
        )

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def drop_absent(**fields):
    return {key: value for key, value in fields.items() if value is not ABSENT}


def generate_run_config(rng, job):
    pick = rng.pick
    usually = rng.usually
    setting = rng.setting
    retry = usually(
        {"attempts": pick(0, 1, 2, 5, None), "backoff": {"max": 0}}, ABSENT, None, {}
    )
    if job == "llm_eval":
        model = drop_absent(
            name=setting(pick("gpt-4-32k", "ada-davinci", "GPT-4")),
            override_prompt=setting("Be brief."),
        )
        limit = pick(0, -1, 1, 3, 70, None, ABSENT)
        return drop_absent(
            eval=setting(rng.choice(EVALS)),
            model=usually(model, None),
            registry=rng.reference(),
            max_samples=limit,
        )
    if job.startswith("suite"):
        name = pick(
            "Native/x",
            "my-cloud/a/b",
            "openai-api/b-c/d",
            "OpenAI-API/b",
            "/x",
            "plain",
        )
        return drop_absent(
            tasks=usually(rng.some(lambda: rng.choice(TASKS), 6), None, ABSENT),
            limit=pick(0, 3, -1, -2.0, -0.5, 1e3, "10", True, [], None, ABSENT),
            create_leaderboard=rng.switch(),
            model=usually(
                drop_absent(
                    model_name=setting(name),
                    base_url=setting("u"),
                    api_key_var=setting("K"),
                ),
                None,
            ),
            artifact_path=rng.reference(),
        )
    if job == "image_prompts":
        prompts = usually(rng.some(lambda: pick(*TEXTS, None)), None, ABSENT)
        return drop_absent(
            model_id=setting("m"),
            prompts=prompts,
            fp_bits=usually(16, 8, None),
            scheduler=setting("ddim"),
        )
    string_fields = "framework_version python_version role bucket instance_type server_url repo_path"
    string_fields += " owner repo ref workflow title color"
    return drop_absent(
        **{
            name: (
                usually("x", setting("%s é"), None, "", ABSENT)
                if rng.random() < 0.5
                else "x"
            )
            for name in string_fields.split()
        },
        artifact=rng.reference(),
        framework=setting(pick("pytorch", "tensorflow", "ensemble")),
        model_type=setting(pick("chat", "code")),
        log_level=usually(pick("DEBUG", ABSENT), None, "info"),
        **{
            name: rng.switch()
            for name in ("update_repo_names", "build_model", "log_converted_model")
        },
        overrides=usually(rng.tree(6, ("a", "A", "b", "version_policy")), None, ABSENT),
        inputs=usually({"z": pick(*TEXTS, None), "a": "1"}, {}, None, ABSENT),
        webhook_url=setting("https://chat.example/hook"),
        retry=retry,
    )


def generate_runs(rng):
    job_types = "llm_eval suite_api suite_checkpoint deploy_endpoint deploy_repository deploy_service image_prompts"
    run_counts = dict.fromkeys(
        [*job_types.split(), "webhook", "workflow_dispatch", "chat_notice"], 40
    )
    for job, count in {**run_counts, "trial": 240, "optimize": 8}.items():
        for i in range(count):
            parent_ref = base64.b64encode(rng.choice(PARENTS)).decode()
            config = (
                {"warmup_rounds": rng.pick(2, -1, None, 99)}
                if job == "optimize"
                else generate_run_config(rng, job)
            )
            yield {
                "run_id": f"{job}{i}",
                "name": rng.pick(
                    "a_b", "A-B", "--a--b", "é", "x" * 62 + "_y", "x" * 62, None
                ),
                "project": rng.pick("lab", "Lab_É ", ""),
                "job": job,
                "state": rng.pick(
                    "finished",
                    "finished",
                    "finished",
                    "running",
                    "pending",
                    "failed",
                    "crashed",
                ),
                "created_at": at(100 * rng.randrange(12)),
                "finished_at": rng.usually(at(86400 * rng.randrange(60)), None),
                "config": rng.usually(config, config, config, None),
                "parent_ref": rng.pick(parent_ref, parent_ref, parent_ref[:-1], None),
                "media": rng.usually(
                    rng.some(lambda: rng.pick("a.png", "", None)), None
                ),
                "sweep_id": rng.sweep_id() if job == "trial" else None,
                "trial_no": rng.usually(rng.randrange(30), 0, None),
                "worker_id": rng.pick(0, 1, None),
                "params": rng.usually(
                    [rng.param() for _ in range(3)], None, [], [None]
                ),
            }


def generate_sweeps(rng):
    def make_parameter():
        low, high = rng.usually(
            rng.pick((1.0, 9.0), (0.1, 0.7), (2.0, 2.0)),
            (0.0, 5.0),
            (3.0, 1.0),
            (None, 1.0),
            (1.0, None),
        )
        return {
            "param": rng.pick("learning_rate", "a", "b", "c", None),
            "values": rng.pick(["x", "x", None], ["é", ""], [], None),
            "value": rng.pick("0", None, None),
            "min": low,
            "max": high,
            "is_int": rng.pick(True, False, None),
            "log": rng.pick(True, False, None),
            "step": rng.pick(0.1, 2.0, 0.0, -1.0, None),
        }

    objective_pool = [
        {"name": name, "goal": goal}
        for name, goal in (
            ("loss", "minimize"),
            ("val_acc", "Max"),
            ("size", "minimize"),
        )
    ]
    fixed_cases = [
        ("loss", "minimize", None),
        ("val_acc", None, objective_pool),
        (None, None, objective_pool[:2]),
        (None, "minimize", objective_pool),
    ]
    for i in range(36):
        random_objectives = rng.usually(
            rng.some(
                lambda: rng.usually(
                    rng.choice(objective_pool), None, {"name": "", "goal": "x"}
                )
            ),
            None,
        )
        metric, goal, objectives = (
            fixed_cases[i]
            if i < 4
            else (
                rng.pick("loss", "Loss", "", None, None),
                "minimize",
                random_objectives,
            )
        )
        yield {
            "sweep_id": f"s{i}",
            "metric": metric,
            "goal": goal,
            "objectives": objectives,
            "parameters": rng.usually(rng.some(make_parameter), None, [None]),
            "pruner": rng.pick("median", "halving", "Median", "", None),
            "sampler": rng.usually("tpe", "brute_force", "", None),
            "run_cap": rng.usually(rng.randint(1, 30), 0, -1, None, 600),
        }


def generate_metric_history(rng):
    timing_metrics = ("before_opt_inference_time_ms", "after_opt_inference_time_ms")
    series = [
        (f"trial{i}", metric)
        for i in range(245)
        for metric in ("loss", "val_acc", "size")
        if rng.random() < 0.7
    ]
    for run_id, metric in [
        *series,
        *(
            (f"optimize{i}", metric)
            for i in range(8)
            for metric in timing_metrics[: 1 + (i > 0)]
        ),
    ]:
        for step in rng.sample(range(-1, 44), rng.pick(1, 3, 12, 25, 40)):
            value = (
                rng.randrange(10) / 4
                if rng.random() < 0.95
                else rng.pick(None, NAN, INF, -INF, -0.0)
            )
            yield {
                "run_id": run_id,
                "metric": metric,
                "step": step,
                "value": value,
                "logged_at": at(86400 * rng.randrange(70)),
            }


def generate_eval_log(rng):
    pick = rng.pick
    payload_factories = {
        "sampling": lambda: drop_absent(
            prompt=rng.usually(rng.some(rng.message, 2), "text", "[]", None, ABSENT),
            sampled=rng.usually(rng.some(lambda: pick(*TEXTS, None), 2), None, ABSENT),
            usage_total_tokens=pick(1, 20, 300, None, ABSENT),
        ),
        "match": lambda: drop_absent(
            correct=pick(True, False, None, ABSENT), sampled="A"
        ),
        "metrics": lambda: drop_absent(
            choice=pick("Y", "y", "N", None, ABSENT),
            score=pick(1, 0.25, None, ABSENT),
            n="7",
        ),
        "Match/é": lambda: rng.tree(7, ("a", "A", "a.b", "b")),
    }
    for run_no in range(45):
        event_types = [
            "sampling",
            *rng.sample(list(payload_factories), rng.randint(1, 4)),
        ]
        for line_no in rng.sample(range(900), 300 if run_no == 0 else 16):
            event_type = rng.choice(event_types)
            event = {
                "sample_id": rng.usually(f"n{rng.randrange(3)}", "", "n3", None),
                "type": event_type,
                "data": payload_factories[event_type](),
            }
            spec = {
                "spec": rng.usually(
                    drop_absent(eval_name=rng.setting(f"e{line_no}")), None
                )
            }
            report = {
                "final_report": pick(
                    {"z": 1, "score": 0.5, "t": True, "n": {"x": 1}},
                    {},
                    0.5,
                    "done",
                    [1],
                    None,
                )
            }
            record = rng.usually(
                event, spec, spec, report, {**event, "data": None}, {**spec, **report}
            )
            yield {
                "run_id": f"llm_eval{run_no}",
                "line_no": line_no,
                "line": rng.damaged(record),
            }


def generate_samples(rng):
    def make_choice():
        text = rng.pick(*TEXTS, None)
        return rng.pick(
            {"message": {"content": text}},
            {"text": text},
            {"message": None},
            {"message": {}},
            {},
            None,
        )

    for path, count in (("big.jsonl", 150), ("small.jsonl", 8), ("notes.JSONL", 3)):
        for line_no in rng.sample(range(999), count):
            edge_case_inputs = [
                "é😀",
                [1, -2],
                [1.0],
                [1e30],
                [True],
                ["a", ""],
                ["a", 1],
                [{}, None],
                [[1]],
                {"role": "user"},
                7.5,
            ]
            response = drop_absent(
                object=rng.pick("chat", "text", "Chat", ABSENT),
                choices=rng.usually(rng.some(make_choice), None, ABSENT),
            )
            yield {
                "path": path,
                "line_no": line_no,
                "input": rng.usually(
                    rng.damaged(rng.some(rng.message)),
                    *map(json.dumps, edge_case_inputs),
                    None,
                ),
                "ideal": rng.pick("A", "a", "", None),
                "response": rng.usually(
                    rng.damaged(
                        {**response, "usage": rng.pick({"total_tokens": 5}, {}, None)}
                    ),
                    None,
                ),
            }


def generate_config_files(rng):
    def make_entry():
        return rng.pick(
            {"name": "N", "desc": None, "sub": {"name": "n", "desc": "d"}},
            {"name": None, "desc": ""},
        )

    def make_node(depth):
        return (
            rng.pick(
                make_entry(),
                {**make_registry(depth - 1), "name": "group"},
                [make_entry()],
                3,
            )
            if depth
            else make_entry()
        )

    def make_registry(depth):
        return {
            key: make_node(depth)
            for key in rng.sample(["a", "b:c", "gpu_x", "sql_query", "Gpu_y"], 3)
        }

    def make_listing_item():
        tasks = rng.usually(
            rng.some(lambda: rng.usually({"name": rng.choice(TASKS)}, {}, None)),
            None,
            ABSENT,
        )
        return drop_absent(
            tasks=tasks,
            metadata=rng.usually(
                {"Sandbox": 1}, {"sandbox": None}, {"sandbox": False}, None
            ),
        )

    multi_file_spec = {
        "args": {
            "few_shot": "small.jsonl",
            "samples_jsonl": "big.jsonl",
            "again": "big.jsonl",
            "n": 3,
            "x": "notes.JSONL",
        }
    }
    small_file_spec = {"args": {"samples_jsonl": "small.jsonl", "gone": "gone.jsonl"}}
    files = {
        "eval_registry": {
            "evals/math.yaml": {
                "sums.v1": multi_file_spec,
                "sums": {"id": "sums.v1"},
                "sums-meta": {"id": "sums.v1"},
            },
            "evals/z/math.yaml": {
                "z": {"id": "z-v2"},
                "z-v2": small_file_spec,
                "sums": {"id": "z-v2"},
                "sums.v12": {"id": "z-v2"},
            },
            "evals/sums.yaml": {"broken": {"id": "sums.v1"}},
            "evals/empty.yaml": {"empty.v0": small_file_spec},
        },
        "name_list": {
            "lists/providers": ["native", "openai-api", "native", None],
            "lists/blocked_tasks": ["blocked", None],
        },
        "service_template": {
            "templates/chat": {
                "a": rng.tree(4),
                "b": {"a": {"b": {}}, "c": [1]},
                "A": "x",
            }
        },
        "model_config": {
            "x/x/net/config": {
                "a": [{"b": 1}],
                "version_policy": {"all": {}},
                "c": None,
            }
        },
        "task_listing": {
            f"listing{i}": rng.some(make_listing_item, 8) for i in range(5)
        },
    }
    files["name_list"]["lists/allowed_tasks"] = ["qa", "code", "blocked", None]
    rows = [
        {"path": path, "kind": kind, "body": body}
        for kind, bodies in files.items()
        for path, body in bodies.items()
    ]
    for i, repo in enumerate(["r0", "r1", "r2", "r3", None]):
        rows.append(
            {
                "path": f"registry{i}",
                "kind": "job_registry",
                "repo": repo,
                "body": make_registry(7),
            }
        )
        for folder in ("a", "b:c", "a/a", "gpu_x", "Gpu_y", "sql_query"):
            for name in ("one.yml", "two.yaml", "sub/three.yml"):
                body = drop_absent(run_name=rng.setting("run"), config=rng.tree(1))
                rows.append(
                    {
                        "path": f"{repo}/jobs/{folder}/configs/{name}",
                        "kind": "job_config",
                        "body": body,
                    }
                )
    return rows


def generate_events(rng):
    pick, usually = rng.pick, rng.usually

    def make_agent_command(i):
        command_type = (
            pick("run", "resume")
            if rng.random() < 0.93
            else pick("stop", "exit", "Run", None)
        )
        run_id = (
            f"trial{rng.randrange(236, 246)}" if rng.random() < 0.97 else pick("", None)
        )
        return {
            "command_id": i,
            "sweep_id": f"s{rng.randrange(14)}",
            "issued_at": at(rng.randrange(6)),
            "type": command_type,
            "run_id": run_id,
        }

    def make_task_result(i):
        scorers = {
            "a.b": {"mean": pick(1, 0.5, None), "stderr": 0.1, "maxErr": 0},
            "c": pick({"acc": pick(0.5, 1)}, {}, None),
        }
        return {
            "result_id": i,
            "run_id": f"{pick('suite_api', 'suite_checkpoint')}{rng.randrange(42)}",
            "model": pick("m", "M", "n"),
            "task": rng.choice(TASKS[:-1]),
            "finished_at": at(rng.randrange(9)),
            "success": pick(True, True, False, None),
            "error_type": pick("DatasetNotFoundError", "Other", None),
            "error": pick("failed", None),
            "evaluation_ref": pick("e1", "e2", None),
            "summary": usually(
                {"output": scorers, "timing": 3}, {}, {"output": None}, None
            ),
        }

    def make_artifact_event(i):
        return {
            "event_id": i,
            "run_id": f"trial{rng.randrange(70)}",
            "action": pick("use", "log"),
            "artifact": rng.choice(ARTIFACTS),
            "version": rng.randrange(11),
            "artifact_type": pick("model", "dataset"),
            "event_at": at(100 * rng.randrange(12)),
            "aliases": pick(
                ["best", "production"],
                ["best", "best", None],
                ["v1", "Production"],
                [],
                None,
                None,
            ),
            "description": pick("text", None),
        }

    def make_server_probe(i):
        return {
            "probe_id": i,
            "run_id": f"{usually('suite_checkpoint', 'deploy_repository')}{rng.randrange(36)}",
            "probed_at": at(100 * rng.randrange(14) + pick(0, 0, 15, 15.000001)),
            "status_code": pick(199, 200, 299, 300, None, None),
            "models": pick(rng.some(rng.served_model, 6), [None], None),
        }

    def make_scored_example(i):
        scores = [
            (
                pick(0.0, 1.0, 2.5, -3.0)
                if rng.random() < 0.97
                else pick(None, NAN, INF, -INF)
            )
            for _ in range(pick(5, 10))
        ]
        label = usually(rng.randrange(10), None, -1, 10)
        return {
            "run_id": f"train{i % 7}",
            "epoch": i % 5,
            "example_no": i,
            "scores": usually(scores, scores, [], None),
            "label": label,
        }

    def make_conversation_turn(i):
        return {
            "conv_id": i % 30,
            "turn": pick(0, 1, 10, None),
            "role": pick("user", "User", None),
            "text": pick(*TEXTS, None),
        }

    row_factories = {
        "agent_commands": make_agent_command,
        "task_results": make_task_result,
        "artifact_events": make_artifact_event,
    }
    row_factories |= {
        "server_probes": make_server_probe,
        "class_scores": make_scored_example,
        "conversations": make_conversation_turn,
    }
    return {
        name: rng.with_repeats([factory(i) for i in range(200)])
        for name, factory in row_factories.items()
    }


def generate_artifact_files(rng):
    for artifact in ARTIFACTS:
        for version in range(12):
            for path in rng.sample(
                ["model_spec.json", "Model_spec.json", ".a/é b"], rng.pick(0, 2, 3, 3)
            ):
                spec = drop_absent(
                    name=rng.pick("m", "", 7, None, ABSENT),
                    override_prompt=rng.pick(*TEXTS, [], ABSENT),
                )
                content = rng.usually(rng.damaged(spec), None, "[]", '{"name": "cut')
                size = rng.pick(0, 2**33, None)
                yield {
                    "artifact": artifact,
                    "version": version,
                    "path": path,
                    "size_bytes": size,
                    "content": content,
                }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = FuzzRandom(seed)
    return {
        "runs": list(generate_runs(rng)),
        "sweeps": list(generate_sweeps(rng)),
        "metric_history": rng.with_repeats(list(generate_metric_history(rng))),
        "eval_log": rng.with_repeats(list(generate_eval_log(rng))),
        "sample_lines": list(generate_samples(rng)),
        "config_files": generate_config_files(rng),
        "images": [
            {
                "image_id": 7 * i - 20,
                "split": rng.usually("train", "test", "Train"),
                "label": rng.pick(3, None),
                "pixels": rng.pixels(),
            }
            for i in range(30)
        ],
        "documents": [
            {"doc_id": i, "text": text}
            for i, text in enumerate([*TEXTS, None, "[PAD] " * 512, "w\r" * 513])
        ],
        **generate_events(rng),
        "sweep_settings": [
            {"sweep_id": f"s{i}", "patience": rng.pick(0, 0, 1, -1, None)}
            for i in range(30)
        ],
        "artifact_files": rng.with_repeats(list(generate_artifact_files(rng))),
    }
