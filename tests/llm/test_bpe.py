import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from runloom.llm.bpe import build_encoder, decode
from runloom.llm.merges import MergeRules
from runloom.llm.queries import TOKENIZER_FILE
from runloom.llm.transducer import Transducer, compile_transducer
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
RULES = MergeRules(str(TOKENIZER_PATH))


def build_transducer(entries, directory):
    (directory / "lexicon.npy").write_bytes(compile_transducer(entries))
    return Transducer(str(directory / "lexicon.npy"))


def test_transducer_maps_only_lexicon_words(tmp_path):
    rng = Random(0)
    words = sorted(
        {bytes(rng.choices(b"ab\xff\0", k=rng.randint(0, 6))) for _ in range(600)}
    )
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randint(0, 4))) for word in words[::2]
    }
    known_mask, counts, ids = build_transducer(entries, tmp_path).look_up(
        pa.array(words)
    )
    results = zip(words, known_mask, np.split(ids, np.cumsum(counts)[:-1]))
    assert {
        word: tuple(token_ids) for word, is_known, token_ids in results if is_known
    } == entries


def test_transducer_shares_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"jump": 2, b"climb": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    transducer = build_transducer(
        {a + b: (stems[a], suffixes[b]) for a in stems for b in suffixes}, tmp_path
    )
    assert len(transducer.keys) == len(b"".join([*stems, *suffixes])) + 1
    assert sorted(transducer.ids) == [1, 2, 3, 7, 8]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=8)
        | st.sampled_from(["'s", "'LL", "<|endoftext|>", "aaa", "the" * 20])
    ).map("".join)
)
def test_per_word_encoding_matches_reference_tokenizer(text):
    _, ids = RULES.encode_words(brute_force.words(text))
    assert ids.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_encode_and_decode_match_reference_tokenizer_for_any_lexicon_size(
    spark, lexicon_words
):
    rng = Random(1)
    special_texts = ["a<|startoftext|>b <|endoftext|><|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *special_texts,
        "a" * 20_001,
        "ab!" * 500,
        generate_prose(rng, 100_000, "de"),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    encoder = build_encoder(docs, RULES, lexicon_words, min_count=2)
    encoded = [
        LIBRARY.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (i, tuple(token_ids), LIBRARY.decode(token_ids, skip_special_tokens=False))
        for i, token_ids in enumerate(encoded)
    ]
    ids = encoder.encode(col("text"))
    round_trip = encoder.round_trip(col("text"))
    assert collect_sorted(docs.select("doc_id", ids, decode(ids, RULES))) == expected
    assert (
        collect_sorted(docs.select("doc_id", round_trip.ids, round_trip.decoded))
        == expected
    )


def test_decode_skips_invalid_ids_and_encode_handles_empty_input(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([320, None, -1, 10**6, 49407],)], "ids array<int>"
    )
    assert collect_sorted(ids_df.select(decode(col("ids"), RULES))) == [
        ("",),
        ("a</w> <|endoftext|>",),
    ]
    empty_df = documents(spark, [])
    assert (
        empty_df.select(build_encoder(empty_df, RULES).encode(col("text"))).collect()
        == []
    )


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        MergeRules(str(TOKENIZER_PATH.with_name("byte_bpe_50k.json")))
