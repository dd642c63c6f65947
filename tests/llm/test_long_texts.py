"""Check that each text operator processes a synthetic 20 MB text without truncation. Each test depends on its last words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import create_documents_df, generate_prose, sha256
from tests.support import rows
from tonewire.llm.collocations import find_collocations
from tonewire.llm.decontamination import find_contamination
from tonewire.llm.jaccard import similarity_groups
from tonewire.llm.language_model import LanguageModel
from tonewire.llm.mixing import mix_sources
from tonewire.llm.quality import QualityClassifier
from tonewire.llm.queries import load_tokenizer
from tonewire.llm.spelling_variants import extract_word_occurrences
from tonewire.llm.suffix_dedup import remove_duplicate_substrings
from tonewire.llm.toxicity import ToxicityModel

ENDING = "blargh snerk fwump grolt zibble quonk drabble yarp skronk vlorp"
LONG_TEXT_WORD_COUNT = 2_500_010


@pytest.fixture(scope="module")
def text():
    return (
        " ".join(map(str, range(10**6, 10**6 + LONG_TEXT_WORD_COUNT - 10)))
        + f" {ENDING}"
    )


@pytest.fixture(scope="module")
def docs(spark, text, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('long')}/documents"
    create_documents_df(spark, [(1, ENDING), (2, text)]).write.parquet(path)
    return spark.read.parquet(path).withColumns(
        {"lang": lit("en"), "source": lit("web")}
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    training_docs = [
        (doc_id, generate_prose(rng, 90) + f" {ENDING}" * (doc_id % 2))
        for doc_id in range(80)
    ]
    return create_documents_df(spark, training_docs), spark.range(80).selectExpr(
        "id AS doc_id", "id % 2 AS label"
    )


def get_long_document_row(df, *exprs):
    return rows(df.filter("doc_id = 2").selectExpr(*exprs))[0]


def test_decontamination(spark, docs):
    result_df = find_contamination(
        docs, spark.createDataFrame([(1, ENDING)], "item_id int, text string")
    )
    assert get_long_document_row(result_df, "hit_spans") == (
        [{"start": LONG_TEXT_WORD_COUNT - 10, "end": LONG_TEXT_WORD_COUNT}],
    )


def test_jaccard_join(docs):
    assert get_long_document_row(
        similarity_groups(docs), "n_shingles", "component_id"
    ) == (LONG_TEXT_WORD_COUNT - 4, 2)


def test_suffix_array_dedup(docs, text):
    assert get_long_document_row(
        remove_duplicate_substrings(docs), "removed_spans"
    ) == ([{"start": len(text) - len(ENDING), "end": len(text)}],)


def test_byte_pair_encoding(spark, docs, text):
    tokenizer = load_tokenizer(spark)
    decoded_df = docs.withColumn("decoded", tokenizer.decode(tokenizer.encode("text")))
    assert get_long_document_row(decoded_df, "sha2(decoded, 256)") == (
        sha256(text.encode()),
    )


def test_language_model(docs):
    model = LanguageModel.train(docs.filter("doc_id = 1"), hash_rows=1 << 10, steps=1)
    assert get_long_document_row(model.score(docs), "n_tokens", "n_known") == (
        LONG_TEXT_WORD_COUNT + 1,
        11,
    )


def test_toxicity(docs, text, examples):
    scored_df = ToxicityModel.train(*examples, "label").score(docs)
    assert get_long_document_row(scored_df, "predicted", "passages.end") == (
        1,
        [len(text)],
    )


def test_quality(docs, examples):
    assert get_long_document_row(
        QualityClassifier.train(*examples, "label").score(docs), "score BETWEEN 0 AND 1"
    ) == (True,)


def test_collocations(docs):
    result_df = find_collocations(docs, max_words=2, min_count=2, top=1)
    assert rows(result_df.select("phrase", "a", "n")) == [
        ("blargh snerk", 2, LONG_TEXT_WORD_COUNT + 10)
    ]


def test_spelling_variants(docs):
    assert extract_word_occurrences(docs).filter("word = 'vlorp'").count() == 2


def test_mixing(docs):
    assert get_long_document_row(
        mix_sources(docs, {"web": 1}).usage(), "size", "taken"
    ) == (LONG_TEXT_WORD_COUNT, LONG_TEXT_WORD_COUNT)
