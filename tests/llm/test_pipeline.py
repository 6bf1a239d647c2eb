import os
from collections import Counter
from hashlib import sha256
from random import Random

from tokenizers import Tokenizer

import corpus_pipeline
from runloom.llm.common import stored
from runloom.llm.queries import TOKENIZER_FILE, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

# Synthetic email address.
EMAIL_ADDRESS = "someone@example.org"


def test_pipeline_applies_every_stage(spark, tables):
    rng = Random(0)
    languages = ["en"] * 100 + ["de"] * 10 + ["fr"] * 10
    texts = [generate_prose(rng, rng.randint(150, 300), lang) for lang in languages]
    texts[119] += f" {EMAIL_ADDRESS}"
    low_quality_texts = [
        generate_prose(rng, 200).upper().replace(" ", "!! ") for _ in range(20)
    ]
    duplicates = [texts[0], texts[1].replace(" ", "  ")]
    input_dir = tables(
        documents=[
            {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text)}
            for doc_id, (text, lang) in enumerate(
                zip(texts + low_quality_texts + duplicates, languages + ["en"] * 22)
            )
        ],
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id < 120)} for doc_id in range(140)
        ],
    )
    docs = with_clashing_columns(read_corpus_table(spark, input_dir))
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, input_dir))
        results.append(sorted(docs.collect()))
    filtered, deduplicated, masked, mixed, encoded = results

    assert [row.doc_id for row in filtered] == [*range(120), 140, 141]
    assert [row.text for row in deduplicated] == texts
    assert [row.text for row in masked] == [
        text.replace(EMAIL_ADDRESS, "[EMAIL]") for text in texts
    ]
    assert all(row.n_chars == len(row.text) for row in masked) and set(mixed) <= set(
        masked
    )
    lang_counts = Counter(row.lang for row in mixed)
    assert (
        lang_counts["en"] < 85 and lang_counts["de"] >= 20 and lang_counts["fr"] >= 20
    )
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for document, row in zip(mixed, encoded, strict=True):
        ids = reference_tokenizer.encode(document.text, add_special_tokens=False).ids
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (
                " ".join(map(str, ids)),
                reference_tokenizer.decode(ids, False),
            )
        )
        assert row[:-1] == (document.doc_id, len(ids), *digests, ids)
    duplicates = Counter(row.doc_id for row in mixed)
    assert [(row.doc_id, row.copy_no) for row in encoded] == [
        (doc_id, n) for doc_id in duplicates for n in range(duplicates[doc_id])
    ]


def test_every_stage_handles_edge_case_and_duplicate_rows(spark, tables):
    input_dir = tables(labels=[{"doc_id": 3, "quality": None}])
    edge_case_docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, generate_prose(Random(1), 50_000)],
        lang=None,
        source=None,
    )
    docs = edge_case_docs.union(edge_case_docs).union(
        spark.createDataFrame([(None,) * 4], edge_case_docs.schema)
    )
    rows_by_stage = {
        name: stage(spark, docs, input_dir).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    assert list(map(len, rows_by_stage.values())) == [25, 10, 25, 25, 25]


def test_empty_corpus_returns_empty_result(spark, tables):
    assert corpus_pipeline.run(spark, tables()).collect() == []
