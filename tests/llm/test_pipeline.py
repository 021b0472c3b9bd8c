"""Tests for the output of each corpus pipeline stage, including edge cases and empty input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from duebook.llm import jobs
from duebook.sources.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    create_documents_df,
    generate_noisy_text,
    edge_case_documents,
    generate_prose,
)
from tests.support import create_df, collect_rows

CLEAN, JUNK = range(90), range(90, 120)


def ids(df):
    return Counter(doc_id for (doc_id,) in collect_rows(df, "doc_id"))


@pytest.fixture(scope="module")
def rows():
    rng, languages = random.Random(1), list(SYLLABLES)
    return [
        *[
            (
                n,
                generate_prose(rng, 20, languages[n % 3]),
                languages[n % 3],
                f"s{n % 2}",
            )
            for n in CLEAN
        ],
        *[(n, generate_noisy_text(rng, 150), "aa", "s0") for n in JUNK],
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    duplicates = [
        (200, rows[0][1], "aa", "s0"),
        (201, f"{rows[1][1]} Ende.", "bb", "s0"),
    ]
    create_df(spark, rows + duplicates, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN, *JUNK] if n % 4]
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, rows, corpus_dir):
    docs_df = create_documents_df(
        spark, [*rows, (200, f"{rows[0][1]} End.", None, None), *edge_case_documents()]
    )
    input_rows = set(collect_rows(docs_df))
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and set(collect_rows(result_df)) <= input_rows
        )
        ids_by_stage[name] = ids(result_df)

    assert set(ids_by_stage["quality_classifier"]) & {*CLEAN, *JUNK} == set(CLEAN)
    assert ids(docs_df) - ids_by_stage["language_id"] == Counter([-1, -2, -3, -4, None])
    assert ids(docs_df) - ids_by_stage["jaccard_join"] == Counter([200, -7, -7, -8])
    assert max(ids_by_stage["source_mixing"][n] for n in CLEAN) == 3
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert ids(packed_df.filter("piece = 0")) == ids(docs_df)


def test_all_stages_handle_empty_input(spark, corpus_dir):
    empty_df = jobs.read_corpus_table(spark, corpus_dir, "documents").filter(
        "doc_id < 0"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, corpus_dir).collect() == []


def test_full_pipeline_packs_a_mix_of_clean_deduplicated_documents(spark, corpus_dir):
    copy_counts = ids(corpus_pipeline.run(spark, corpus_dir).filter("piece = 0"))
    assert set(copy_counts) < set(CLEAN)
    assert {copy_counts[n] for n in CLEAN[::2]} == {1, 2} and {
        copy_counts[n] for n in CLEAN[1::2]
    } == {0, 1}
