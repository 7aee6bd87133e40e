"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 345 -- 6!",
    "Ünï ÇØDE İstanbul ΣΑΣ 漢字 😀 no break\x00nul",
    "same words again",
    "SAME   words\nagain",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key kept utf8 row score size draw label block count value a.b".split()
)

_SYLLABLES = {
    "aa": "ka lo mi nu pe ra".split(),
    "bb": "sch ung eit ach zwö tür".split(),
    "cc": "да ни ко ве ру ль".split(),
}


def generate_text(seed: int, words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(spark, texts, ids=None, **columns):
    """Build a DataFrame of ``doc_id``, ``text`` and ``columns``, plus columns with conflicting names."""
    data = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(data | make_conflicting_columns(len(texts))))


def make_conflicting_columns(num_rows: int) -> dict[str, pa.Array]:
    return {
        name: pa.array(["extra"] * num_rows, pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
