from collections import Counter

import pytest

import corpus_pipeline
from fleetgauge.llm.queries import read_table
from fleetgauge.sources.workspace import staged
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_rows
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_near_duplicates import brute_force_duplicate_groups


def collect_stage_results(spark, data_dir: str) -> list[list]:
    """Return the input rows of ``documents``, followed by the output rows of each stage."""
    docs_df = read_table(spark, data_dir, "documents")
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(staged(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def write_dataset(spark, data_dir, docs, labels) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, recording):
    docs, language_filtered, quality_filtered, deduplicated, mixed, encoded = (
        collect_stage_results(spark, recording)
    )
    assert (
        set(docs)
        >= set(language_filtered)
        > set(quality_filtered)
        > set(deduplicated)
        > set(mixed)
    )
    assert len(language_filtered) > 0.99 * len(docs)

    retained_ids = {row.doc_id for row in quality_filtered}
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in retained_ids)
        for row in read_rows(recording, "labels")
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]

    groups = brute_force_duplicate_groups(
        {row.doc_id: row.text for row in quality_filtered}, 5
    )
    assert sorted(row.doc_id for row in deduplicated) == [
        doc_id for doc_id, *_, is_kept in groups if is_kept
    ]

    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
    assert max(Counter(mixed).values()) <= 3
    assert word_counts["src0"] > 1.8 * word_counts["src1"] > 2.5 * word_counts["src10"]

    expected = [
        (row.doc_id, reference_round_trip("word_bpe_49k", row.text)[0]) for row in mixed
    ]
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(expected)


def test_pipeline_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40) for seed in range(10)),
        generate_text(99, 60_000),
    ]
    ids = list(range(len(texts)))
    docs_df = documents(
        spark,
        [*texts, *texts, "without an id"],
        ids=[*ids, *ids, None],
        lang=["aa", None] * len(texts) + [None],
        source=["s" if doc_id % 2 else None for doc_id in ids] * 2 + [None],
    )
    _, language_filtered, quality_filtered, deduplicated, mixed, encoded = (
        collect_stage_results(
            spark, write_dataset(spark, tmp_path, docs_df, [(None, 1), (3, None)])
        )
    )
    assert {row.doc_id for row in language_filtered} == {None, *ids} - {0, 1, 2, 4}
    assert len(quality_filtered) == len(language_filtered)
    assert sorted(row.doc_id for row in deduplicated) == [3, 5, 6, *ids[8:]]
    assert len(encoded) == len(mixed) > 0


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, None]),
        ("quality", [1, 2, 3, 3, None]),
        ("near_dedup", [1, 2, 3]),
        ("source_mix", [3]),
        ("bpe", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_rows_normally_filtered_upstream(
    spark, tmp_path, name, kept
):
    texts = [None, "", "twice", "twice", "no id"]
    ids = [1, 2, 3, 3, None]
    docs_df = documents(
        spark, texts, ids, lang=[None, None, "aa", "aa", None], source=[None] * 5
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_dataset(spark, tmp_path, docs_df, [])
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    data_dir = write_dataset(
        spark, tmp_path, documents(spark, [], lang=[], source=[]), []
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
