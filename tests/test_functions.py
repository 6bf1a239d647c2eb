"""Edge-case tests for column expressions. All chat messages and malformed JSON are synthetic test data."""

import base64
import json
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit, parse_json, struct, to_json

from runloom.functions import chat, common, names, pricing, scores, seeded, variant
from tests.support import plain


@pytest.fixture
def apply(spark):
    """Return a helper that loads values into column ``x``, evaluates an expression and collects the results."""

    def evaluate(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [plain(row[0]) for row in df.select(expression).collect()]

    return evaluate


def test_parse_json_strict_requires_single_complete_value(apply):
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1}]',
        '{"a":1},2',
        '{"a":1',
        "{'a':1}",
        "NaN",
        "",
        " ",
        None,
    ]
    valid = {
        ' {"a":1}\n': "object",
        "[]": "array",
        '"x"': "string",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    json_types = apply(
        variant.json_type_of(variant.parse_json_strict("x")), [*invalid, *valid]
    )
    assert json_types == [None] * len(invalid) + list(valid.values())


def test_deep_merge_preserves_sibling_keys_and_replaces_non_objects(apply):
    base = {"a": {"b": {"c": 1, "d": 2}, "e": [1, 2]}, "f": 1, "{": "}}"}
    cases = [
        ({}, base),
        ({"a": {}}, base),
        (
            {"a": {"b": {"c": None}, "e": []}},
            {**base, "a": {"b": {"c": None, "d": 2}, "e": []}},
        ),
        ({"a": 0, "F": {}}, {**base, "a": 0, "F": {}}),
        ({"f": {"g": {"h": {"i": 1}}}}, {**base, "f": {"g": {"h": {"i": 1}}}}),
    ]
    assert apply(variant.object_depth("x"), [json.dumps(base)]) == [3]
    merged = to_json(
        variant.merge_objects(parse_json(lit(json.dumps(base))), parse_json("x"), 3)
    )
    results = apply(merged, [json.dumps(override) for override, _ in cases])
    assert [json.loads(result) for result in results] == [
        expected for _, expected in cases
    ]


def test_system_prompt_override_is_idempotent_and_keeps_the_last_message(apply):
    old = ("system", "old")
    user = ("user", "hi")
    null_role = (None, "?")
    new = ("system", "new")
    overridden = chat.override_system_prompt("x", lit("new"))
    conversations = [[], [old, old], [old, old, user, old], [null_role, old], None]
    expected = [(new,), (new, old), (new, user, old), (new, null_role, old), None]
    assert apply(overridden, conversations, chat.MESSAGES_SCHEMA) == expected
    assert (
        apply(
            chat.override_system_prompt(overridden, lit("new")),
            conversations[2:],
            chat.MESSAGES_SCHEMA,
        )
        == expected[2:]
    )


def test_to_html_escapes_content_unless_disabled(apply):
    transcript = chat.append_answer(
        array().cast(chat.MESSAGES_SCHEMA), array("x", lit(None)), lit(False)
    )
    [escaped], [raw] = (
        apply(chat.to_html(transcript, escape), ['<b>&amp;"%s'])
        for escape in (True, False)
    )
    assert (
        'class="message-bubble assistant false"' in escaped
        and ">&lt;b&gt;&amp;amp;&quot;%s<" in escaped
    )
    assert '><b>&amp;"%s<' in raw


def test_chat_template_controls_affixes_trimming_and_turn_suffix(apply):
    template = chat.ChatTemplate(
        {"user": ("U:", " ")}, trim_turns=False, turn_suffix="|"
    )
    turns = [("user", "a\n"), ("tool", "b"), ("user", None)]
    assert apply(chat.apply_template("x", template), [turns], chat.MESSAGES_SCHEMA) == [
        "U:a\n |U: |"
    ]


def test_completion_cost_uses_first_matching_model_family(apply):
    costs = apply(
        pricing.completion_cost(lit(1000), "x"),
        ["ft:curie-gpt-4", "text-davinci", "GPT-4", None],
    )
    assert costs == pytest.approx([0.06, 0.12, 0, 0])


def test_parse_reference_strips_only_the_scheme_prefix(apply):
    parts = struct(*names.parse_reference("x").values())
    references = [
        "artifact://art/i/fact:v007",
        "a/b/c d:v1234567890",
        "a/b/c:v1\n",
        "a/b:v1",
        "a/b/c:",
        "a/b/c:d:e",
    ]
    assert apply(parts, references) == [
        (True, "art", "i", "fact", 7, None),
        (True, "a", "b", "c d", None, "v1234567890"),
        (True, "a", "b", "c", None, "v1\n"),
        *[(False, None, None, None, None, None)] * 3,
    ]


def test_to_dns_label_is_idempotent(apply):
    texts = ["__Ünï_-_code--", "İK", "a" * 62 + "-b", "é", "x-é-y"]
    labels = apply(names.to_dns_label("x"), texts)
    assert labels == ["n-code", "ik", "a" * 62, "", "x-y"]
    assert apply(names.to_dns_label("x"), labels) == labels


def test_decode_run_id_requires_strict_base64_and_valid_utf8(apply):
    valid, empty_id, too_few_fields, invalid_utf8 = (
        base64.b64encode(raw).decode()
        for raw in ("Run:v1:é1:p".encode() + b"x", b"Run:v1::p", b"a:b", b"a:b:c:\xff")
    )
    malformed = [
        empty_id,
        too_few_fields,
        invalid_utf8,
        valid.rstrip("="),
        valid + "\n",
        " " + valid,
        "",
    ]
    assert apply(names.decode_run_id("x"), [valid, *malformed]) == ["é1"] + [
        None
    ] * len(malformed)


def test_argmax_returns_first_index_on_ties(apply):
    inf = float("inf")
    vectors = [[1.0, 3.0, 3.0], [-inf, -inf], [0.0, inf], [-0.0, 0.0]]
    assert apply(scores.argmax("x"), vectors, "array<float>") == [1, 0, 1, 0]


def test_seconds_between_ignores_session_time_zone(apply, settings):
    elapsed_seconds = common.seconds_between(
        common.timestamp("2025-03-09 01:59:59.5"), col("x").cast("timestamp_ntz")
    )
    with settings({"spark.sql.session.timeZone": "America/New_York"}):
        assert apply(elapsed_seconds, ["2025-03-09 03:00:00"]) == [3600.5]


def test_halton_coordinates_are_exact_and_remain_stratified_when_scrambled(apply):
    unscrambled = apply(
        seeded.radical_inverse(col("x"), lit(3)), [1, 3, 5, 243], "bigint"
    )
    assert unscrambled == [
        float(Fraction(*pair)) for pair in ((1, 3), (1, 9), (7, 9), (1, 729))
    ]
    scrambled = apply(
        seeded.radical_inverse(col("x"), lit(3), lit(7)), range(1, 28), "bigint"
    )
    assert (
        sorted(int(u * 27) for u in scrambled) == list(range(27))
        and scrambled[0] != unscrambled[0]
    )
