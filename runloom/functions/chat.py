"""Parse, transform and render chat conversations stored as arrays of (role, content) structs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    concat,
    concat_ws,
    create_map,
    forall,
    format_string,
    greatest,
    lit,
    nullif,
    replace,
    rtrim,
    struct,
    to_variant_object,
    transform,
    when,
)

from runloom.functions import variant
from runloom.functions.common import ColumnOrName, fill_null, to_column

MESSAGES_SCHEMA = "array<struct<role: string, content: string>>"

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

# Template for one message; the placeholders are role, correctness CSS class and content.
HTML_BUBBLE = (
    '<div class="message-bubble %1$s %2$s">'
    '<div class="message-role">%1$s</div><div class="message-content">%3$s</div></div>'
)

HTML_STYLE = """<style>
.message-bubble { margin: 6px 0; padding: 8px 12px; border-radius: 8px; background: #eef1f5; white-space: pre-wrap; }
.message-role { font-weight: 600; }
.message-bubble.true { background: #d5f0d9; }
.message-bubble.false { background: #f8d9d6; }
</style>
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Prompt format for a served model: a per-role prefix and suffix, then optional trimming and a turn suffix."""

    roles: Mapping[str, tuple[str, str]]
    trim_turns: bool = True
    turn_suffix: str = "\n"


# Prompt format for instruction-tuned chat models.
INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": ("[INST] <<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("", " [/INST] "),
        "assistant": ("", " </s><s>[INST] "),
    }
)


def parse_messages(value: ColumnOrName) -> Column:
    """Parse a VARIANT array containing only objects into messages; return null for any other value."""
    messages = variant.convert(value, MESSAGES_SCHEMA)
    return when(forall(messages, lambda message: message.isNotNull()), messages)


def override_system_prompt(messages: ColumnOrName, prompt: ColumnOrName) -> Column:
    """Replace the leading system messages with one containing ``prompt``. The last message is always preserved."""
    return _replace_leading_system_messages(
        messages, to_column(messages)["role"], _system_message(prompt)
    )


def override_system_prompt_variant(value: ColumnOrName, prompt: ColumnOrName) -> Column:
    """Override the system prompt in a VARIANT message array, returning ``array<variant>`` with all fields preserved."""
    messages = variant.as_array(value)
    roles = transform(messages, lambda message: variant.field(message, "role"))
    return _replace_leading_system_messages(
        messages, roles, to_variant_object(_system_message(prompt))
    )


def _system_message(prompt: ColumnOrName) -> Column:
    return struct(lit("system").alias("role"), to_column(prompt).alias("content"))


def _replace_leading_system_messages(
    messages: ColumnOrName, roles: Column, system_message: Column
) -> Column:
    size = array_size(messages)
    first_non_system = array_position(
        transform(roles, lambda role: role.eqNullSafe("system")), False
    )
    start = coalesce(nullif(first_non_system, lit(0)), greatest(size, lit(1))).cast(
        "int"
    )
    return concat(array(system_message), F.slice(messages, start, size))


def append_answer(
    messages: ColumnOrName, sampled: ColumnOrName, correct: Column
) -> Column:
    """Append the sampled answer and its correctness flag to the prompt messages. Null messages give an empty array."""

    def build_turn(role: Column, content: Column, is_correct: Column) -> Column:
        return struct(
            role.alias("role"),
            content.alias("content"),
            is_correct.cast("boolean").alias("correct"),
        )

    prompt = transform(
        messages,
        lambda message: build_turn(message["role"], message["content"], lit(None)),
    )
    answer = build_turn(lit("assistant"), concat_ws("\n", sampled), correct)
    return coalesce(concat(prompt, array(answer)), array())


def to_markdown(messages: ColumnOrName) -> Column:
    """Render each message as a Markdown role heading followed by its content."""

    def render_message(message: Column) -> Column:
        return concat_ws(
            "", lit("# "), message["role"], lit("\n"), message["content"], lit("\n\n")
        )

    return array_join(transform(messages, render_message), "")


def to_html(transcript: ColumnOrName, escape: bool = True) -> Column:
    """Render a transcript as HTML message bubbles with role and correctness CSS classes, styled by ``HTML_STYLE``."""

    def render_text(text: Column) -> Column:
        for character, entity in HTML_ENTITIES.items() if escape else ():
            text = replace(text, lit(character), lit(entity))
        return fill_null(text, "")

    def render_message(message: Column) -> Column:
        css_class = fill_null(message["correct"].cast("string"), "None")
        return format_string(
            HTML_BUBBLE,
            render_text(message["role"]),
            css_class,
            render_text(message["content"]),
        )

    return array_join(transform(transcript, render_message), "\n")


def filter_supported_messages(messages: ColumnOrName, template: ChatTemplate) -> Column:
    """Keep only messages whose role is defined in the template."""
    return F.filter(messages, lambda message: message["role"].isin(*template.roles))


def apply_template(messages: ColumnOrName, template: ChatTemplate) -> Column:
    """Render a conversation as a single prompt string, skipping messages with unsupported roles."""
    affixes = create_map(
        *(
            lit(item)
            for role, pair in template.roles.items()
            for item in (role, list(pair))
        )
    )

    def render_turn(message: Column) -> Column:
        pair = affixes[message["role"]]
        text = concat_ws("", pair[0], message["content"], pair[1])
        if template.trim_turns:
            text = rtrim(text, lit(" \t\r\n"))
        return concat(text, lit(template.turn_suffix))

    return array_join(
        transform(filter_supported_messages(messages, template), render_turn), ""
    )
