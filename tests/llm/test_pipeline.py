"""Tests that each pipeline stage applies its changes and leaves clean documents unchanged."""

import base64
import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import edited
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_redaction_updates_n_chars_only_for_changed_texts(spark):
    docs_df = make_df(
        spark,
        [(1, "a" * 40, "en", "web", 40), (2, "fine", None, None, 99)],
        DOCUMENTS_SCHEMA,
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, "")
    assert redacted_df.dtypes == docs_df.dtypes
    assert sorted(redacted_df.collect()) == [
        (1, "[REDACTED]", "en", "web", 10),
        (2, "fine", None, None, 99),
    ]
