"""Small test corpora. All texts, names and numbers are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es".split(),
    "de": "sch ung keit ver ber lich ein zu pf tz ä ö ü".split(),
    "fr": "eau eux ment que ier oi ai ou ç é è ê le".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "ÀB İ ẞ ΟΔΟΣ é ﬁ K",
    "no break here\x1cand\x85there end",
    "😀 日本語 текст \x00 nul\x00",
    "a a a a a a a",
    "same line\nsame line\n \n \nsame line \nsame line\r\n",
    "It's <b>#1</b> & 100% I'LL |x| $$$ we've",
]


def generate_prose(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, biased toward short words."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(
    spark: SparkSession, texts, lang: str | None = "en", source: str | None = "site"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    names = """
        row _id _variant _key_hash score kept label host n_words n_tokens fingerprint component_id rate draw spans ids
        block shard node first count x size word domain a.b
    """.split()
    return df.withColumns({name: lit("extra") for name in names})
