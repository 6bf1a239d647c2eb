"""Generate synthetic tagger training examples for corpora without PII annotations.

Each example is a corpus passage with one insertion: a synthetic entity, or a hard negative that resembles one. In the
templates below, ``<`` and ``>`` delimit the entity, ``#`` is a random digit, and ``{name}`` is a sampled placeholder.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from runloom.llm.pii_patterns import Span

ENTITY_TEMPLATES = {
    "address": [
        "<{house} {Word} {street}>",
        "{to_place} <{house} {Word} {street}>",
        "{to_place} <{house} {Word} {Word} {street}>",
        "<{house} {Word} {street}, {Word} #####>",
    ],
    "birth_date": [
        "born <{date}>",
        "born on <{date}>",
        "date of birth: <{date}>",
        "DOB: <{date}>",
    ],
    "iban": [
        "<{country}## #### #### #### #### ##>",
        "IBAN <{country}####################>",
    ],
    "local_phone": [
        "<(###) ###-####>",
        "<###-###-####>",
        "call <###.###.####>",
        "phone: <0### ### ####>",
    ],
    "name": [
        *["{title} <{Word} {Word}>", "{title} <{Word}>"] * 3,
        "{to_person} <{Word} {Word}>",
        "{to_person} <{given} {Word}>",
        "Dear <{Word} {Word}>,",
        *["<{given} {Word}>"] * 8,
    ],
    "national_id": ["<###-##-####>", "SSN <###-##-####>", "SSN: <#########>"],
    "secret": [
        "<AKIA{key}>",
        "{setting}=<{hex}>",
        "{setting}: <{password}>",
        '{setting} = "<{hex}>"',
        "{setting}=<{password}>",
        "{setting}=<{word}{Word}>",
        "{setting}: '<{hex}>'",
    ],
    "spelled_email": [
        "<{word} [at] {word} [dot] {domain}>",
        "<{word}.{word}(at){word}.{domain}>",
        "<{word} at {word} dot {domain}>",
    ],
}
NEGATIVE_TEMPLATES = [
    *(
        "{number}",
        "{number} {number} {number}",
        "{number} {Word}",
        "{number} {Word} {Word}",
        "page {number}",
    ),
    *(
        "Version #.#.",
        "version #.",
        "{Word} License, Version #.#.",
        "{WORD} {WORD}-{WORD} #.#.",
        "v#.##.#",
    ),
    *(
        "{date}",
        "on {date}",
        "in 20##",
        "Copyright (c) 20## {Word} {Word}",
        "##:##",
        "19##-20##",
        "({number})",
    ),
    *(
        "${number}.##",
        "{number}%",
        "#,###,###",
        "9##.###.#.##",
        "ISBN 978-#-###-#####-#",
        "order #########",
    ),
    *(
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "+# ###",
        "{word}={number}",
        "{word}#",
    ),
    *(
        "commit {hex}",
        "{WORD}{WORD}{WORD}{WORD}",
        "{WORD}! {WORD}{WORD}{WORD}{WORD}!!",
        "a dot {word}",
    ),
    *(
        "{Word} {Word}",
        "the {Word} {Word}",
        "in {Word} {Word}",
        "{Word} {Word} {Word}",
        ". {Word} {Word}",
    ),
    *(
        "Dear {addressee},",
        "Dear {addressee}",
        "{to_person} {word} {word}",
        "{setting} {word}",
        "{word}={word}",
    ),
    *(
        "{word}: {word}{Word}",
        "{WORD} {WORD} {WORD} {WORD}",
        "{to_place} {number} {word} {word}",
        "{word} at {word}",
    ),
    *(
        "{number} {number} {number} {number} {number} {number} {number}",
        "{word}.{word}({word}, {number})",
    ),
    *(
        "\n{Word} {Word}\n",
        "{Word} {Word} {Word} {Word} {Word} {Word}",
        '"{word}#"',
        '"#x"',
        "{word} = '{word}#'",
    ),
    *(
        "#e##",
        "0x{hex}",
        '{word} = "{word}"',
        "[{number}, {number}, {number}]",
        "({Word} {Word})",
    ),
]
PLACEHOLDER_VALUES = {
    "street": ["Street", "St", "Avenue", "Ave", "Road", "Lane", "Drive", "Boulevard"],
    "title": [
        "Mr",
        "Mr.",
        "Mrs",
        "Mrs.",
        "Ms",
        "Ms.",
        "Dr",
        "Dr.",
        "Prof.",
        "Herr",
        "Frau",
        "Mme",
        "Sr.",
        "Sra.",
    ],
    "house": ["#", "##", "###", "####", "##A", "###B"],
    "to_place": ["lives at", "at", "to", "address:"],
    "to_person": [
        "my name is",
        "Name:",
        "contact",
        "ask",
        "signed by",
        "written by",
        "Regards,",
        "Sincerely,",
    ],
    "addressee": [
        "Customer",
        "Sir",
        "Madam",
        "Team",
        "Reader",
        "Colleagues",
        "Valued Customer",
        "Hiring Manager",
    ],
    "setting": [
        "password",
        "PASSWORD",
        "Password",
        "passwd",
        "token",
        "secret",
        "api_key",
        "API_KEY",
    ],
    # Common English, French, German and Spanish given names.
    "given": """
        Alice Ana Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elena
        Elizabeth Emily Emma Francisco George Hannah Hans Helen Isabel Jacques James Jane Javier Jean Jennifer John
        Jose Joseph Juan Julia Karen Klaus Laura Linda Lisa Luis Manuel Margaret Maria Marie Mary Matthew Michael
        Monika Nicolas Patricia Paul Pedro Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas William
    """.split(),
    "country": ["DE", "ES", "FR", "GB"],
    "domain": ["com", "org", "net", "edu", "de", "fr"],
    "number": ["#", "##", "###", "####"],
    "date": ["19##-0#-1#", "2#/0#/19##", "1#.0#.20##"],
}


def generate_synthetic_examples(
    passages: Sequence[Sequence[str]], n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``n_examples`` (text, spans) pairs, half of them negative. ``passages`` holds word lists and may be empty."""
    rng = Random(seed)
    entity_templates = [
        (kind, template)
        for kind, templates in ENTITY_TEMPLATES.items()
        for template in templates
    ]
    for i in range(n_examples):
        words = (
            rng.choice(passages)
            if passages
            else [_sample_placeholder("word", rng) for _ in range(8)]
        )
        insert_pos = rng.randint(0, len(words))
        left_context = " ".join([*words[:insert_pos], ""])
        right_context = " ".join(
            [rng.choice(["", "", "", ".", ","]), *words[insert_pos:]]
        )
        if i % 2:
            yield left_context + _fill_template(
                NEGATIVE_TEMPLATES[i // 2 % len(NEGATIVE_TEMPLATES)], rng
            ) + right_context, []
        else:
            kind, template = entity_templates[i // 2 % len(entity_templates)]
            prefix, entity, suffix = re.split("[<>]", _fill_template(template, rng))
            start = len(left_context + prefix)
            yield left_context + prefix + entity + suffix + right_context, [
                Span(kind, start, start + len(entity))
            ]


def _fill_template(template: str, rng: Random) -> str:
    expanded = re.sub(
        r"\{(\w+)\}", lambda match: _sample_placeholder(match[1], rng), template
    )
    return re.sub("#", lambda _: rng.choice(string.digits), expanded)


def _sample_placeholder(name: str, rng: Random) -> str:
    if name in PLACEHOLDER_VALUES:
        return rng.choice(PLACEHOLDER_VALUES[name])
    alphabet, min_length, max_length = {
        "word": (string.ascii_lowercase, 3, 8),
        "key": (string.ascii_uppercase + "234567", 16, 16),
        "hex": ("0123456789abcdef", 12, 44),
        "password": (string.ascii_letters + string.digits, 7, 24),
    }[name.lower()]
    text = "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
    return (
        text.upper()
        if name.isupper()
        else text.capitalize() if name.istitle() else text
    )
