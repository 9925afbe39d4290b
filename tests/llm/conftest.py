"""Edge-case and empty corpus fixtures for the LLM tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import read_rows


@pytest.fixture(scope="session")
def corpus_dir(given_dirs, tmp_path_factory) -> str:
    """Write the sample tables with extra null, empty, very long and duplicate rows, and return the directory."""
    data_dir = tmp_path_factory.mktemp("corpus")
    source_dir = given_dirs[0]
    page = read_rows(source_dir, "pages")[3]
    vector = read_rows(source_dir, "embeddings")[3]["embedding"]
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 60_000)]
    vectors = [
        None,
        [],
        [0.0] * 64,
        vector,
        [2 * x for x in vector],
        [None, *vector[1:]],
        [float("nan"), *vector[1:]],
    ]
    extra_rows = {
        "documents": [{"doc_id": -1 - i, "text": text} for i, text in enumerate(texts)],
        "embeddings": [
            {"vec_id": -1 - i, "embedding": value} for i, value in enumerate(vectors)
        ],
        "pages": [
            {"page_id": 10**6 + i, "html": html}
            for i, html in enumerate([*texts, page["html"]])
        ],
        "benchmark": [
            {"item_id": 1000, "text": None},
            {"item_id": 1001, "text": "Tab separated"},
        ],
        "labels": [{"doc_id": -1, "quality": 1}, {"doc_id": -2}],
        "conversations": [
            {"conv_id": -1 - i // 4, "turn": i or None, "text": text}
            for i, text in enumerate(texts)
        ],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(corpus_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in (
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
