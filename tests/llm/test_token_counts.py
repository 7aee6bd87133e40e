import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm import queries
from fleetgauge.llm.token_counts import (
    ALLOCATION_RULES,
    count_section_tokens,
    fields,
    line_sections,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
)


@pytest.fixture(scope="module")
def spans():
    """Provide reference token spans from an independent library with its own copy of the vocabulary."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def compute_reference_token_counts(
    spans, section_texts: list[str], rule: str = "majority"
) -> list[tuple]:
    """Compute (tokens, boundary-crossing tokens, document total) per section, character by character."""
    section_by_char = [index for index, text in enumerate(section_texts) for _ in text]
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in spans("".join(section_texts)):
        section_ids = section_by_char[start:end]
        assigned_id = {
            "first": section_ids[0],
            "last": section_ids[-1],
            "majority": max(section_ids, key=section_ids.count),
        }[rule]
        token_counts[assigned_id] += 1
        crossing_counts[assigned_id] += section_ids[0] != section_ids[-1]
    return [
        (token_counts[index], crossing_counts[index], token_counts.total())
        for index in range(len(section_texts))
    ]


def assert_lines_match(result_df, texts: dict, spans):
    sections_by_doc = defaultdict(list)
    for row in sorted(result_df.collect()):
        sections_by_doc[row.doc_id].append(row)
    assert sections_by_doc.keys() == texts.keys()
    for doc_id, rows in sections_by_doc.items():
        text = texts[doc_id] or ""
        lines = [text[row.start_char : row.end_char] for row in rows]
        assert "".join(lines) == text and all(
            line.endswith("\n") for line in lines[:-1]
        )
        assert [row[-3:] for row in rows] == compute_reference_token_counts(
            spans, lines
        )


def test_counts_tokens_per_line_without_shuffle(spark, recording, spans):
    result_df = queries.tokens_per_line(spark, recording)
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(recording, "documents")}
    assert_lines_match(result_df, texts, spans)
    assert "Exchange" not in get_executed_plan(result_df)


def test_counts_tokens_in_edge_case_and_long_texts(spark, spans):
    long_texts = [
        generate_text(1, 100_000),
        "a" * 300_000,
        "a" + " " * 1_200_000 + "b\n",
        "c" + "\t" * 1_200_000,
    ]
    texts = [*EDGE_CASE_TEXTS, "a\n\n\n\nb\n", "<|endoftext|>", *long_texts]
    result_df = count_section_tokens(documents(spark, texts), line_sections())
    assert_lines_match(result_df, dict(enumerate(texts)), spans)


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_spanning_fields_follow_allocation_rule(spark, spans, rule):
    rows = [
        ("the in", "form", "ation age"),
        ("he", None, "re"),
        ("a", "ccord", "ing"),
        ("é", "😀", ""),
    ]
    docs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["doc_id", *"abc"]
    )
    actual = sorted(
        count_section_tokens(docs_df, fields(*"abc", separator=""), rule=rule).collect()
    )
    expected = [
        counts
        for row in rows
        for counts in compute_reference_token_counts(
            spans, [text or "" for text in row], rule
        )
    ]
    assert [row[-3:] for row in actual] == expected
    assert [row.section for row in actual] == list("abc") * 4
    assert sum(row.n_crossing for row in actual) >= 3


def test_handles_duplicate_rows_null_sections_invalid_utf8_and_empty_input(spark):
    docs_df = documents(spark, ["one two"] * 2, ids=[None] * 2)
    assert (
        count_section_tokens(docs_df, line_sections()).collect()
        == [(None, 0, "line", 0, 7, 2, 0, 2)] * 2
    )
    null_sections = F.lit(None).cast("array<struct<name: string, text: string>>")
    assert count_section_tokens(docs_df, null_sections).first() == (
        None,
        0,
        None,
        0,
        0,
        0,
        0,
        0,
    )
    # Synthetic test bytes that are not valid UTF-8.
    invalid_utf8_df = docs_df.withColumn(
        "text", F.unhex(F.lit("61ff0ac3")).cast("string")
    )
    assert [
        row.end_char
        for row in count_section_tokens(invalid_utf8_df, line_sections()).collect()
    ] == [3, 4] * 2
    assert count_section_tokens(docs_df.limit(0), line_sections()).collect() == []
