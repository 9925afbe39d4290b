"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All but the last
return the ``documents`` columns and drop any others. Empty input produces empty output at every stage. Each text is
processed whole, so a task needs enough memory for several tens of times the size of a single text.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomerge.llm.credentials import with_secret_spans
from geomerge.llm.decontamination import is_contaminated, with_benchmark_overlap
from geomerge.llm.jaccard import jaccard_join
from geomerge.llm.jobs import BYTE_VOCABULARY, SEQUENCE_END_ID, read_corpus_table
from geomerge.llm.language import LETTER_PATTERN, train_language_model
from geomerge.llm.packing import HarmonicPacking, pack_documents
from geomerge.llm.spans import replace_spans
from geomerge.llm.tokenizer import Vocabulary
from geomerge.llm.workers import enable_memory_reuse
from geomerge.plans.bloom import bloom_anti_join
from geomerge.plans.checkpoints import materialize_with_stats, new_checkpoint_path
from geomerge.plans.joins import lookup
from geomerge.plans.windows import top_n_per_key

log = logging.getLogger(__name__)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SECRET_MARKER = "[REDACTED]"
PACKING_CONFIG = HarmonicPacking(shortest_piece=32)

MIN_LANGUAGE_SCORE = 0.4
"""Set below 0.5 so that texts mixing two known languages are kept."""


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled documents and keep all documents, labelled or not, in a known language.

    Drops texts in other scripts, random strings, and texts that are null or contain no letters. Duplicate rows get the
    same result. If no document is labelled, logs a warning and keeps every text that contains a letter.
    """
    enable_memory_reuse(spark)
    model = train_language_model(docs, open_set=True)
    if not model.languages:
        log.warning(
            "no document has a language label, so none is rejected for its language"
        )
        return docs.select(COLUMNS).where(F.col("text").rlike(LETTER_PATTERN))
    return docs.select(COLUMNS).where(
        model.predict(F.col("text"))["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each cluster of near-duplicates.

    Texts without words are not clustered and are kept. Rows with a null id are dropped. If several rows share an id,
    the one with the longest text is kept.
    """
    enable_memory_reuse(spark)
    docs_with_id = docs.select(COLUMNS).where("doc_id IS NOT NULL")
    near_duplicate_ids = (
        jaccard_join(docs_with_id, count_links=False)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    non_unique_ids = materialize_with_stats(
        docs_with_id.groupBy("doc_id").count().where("count > 1").drop("count")
    )
    deduplicated = bloom_anti_join(
        docs_with_id, near_duplicate_ids.union(non_unique_ids.df)
    )
    if non_unique_ids.rows:
        id_collisions = lookup(
            docs_with_id,
            non_unique_ids.df.subtract(near_duplicate_ids),
            ["doc_id"],
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            top_n_per_key(
                id_collisions, ["doc_id"], ["octet_length(text) DESC", *COLUMNS[1:]]
            ).drop("rank")
        )
    return deduplicated.select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    with_overlap = with_benchmark_overlap(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return with_overlap.where(~is_contaminated(F.col("overlap"))).select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a redaction marker and update ``n_chars``.

    Duplicate rows are preserved. Rows without secrets, including null and empty texts, are returned unchanged.
    """
    redacted_text = replace_spans(F.col("text"), F.col("secrets"), SECRET_MARKER)
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        with_secret_spans(docs.select(COLUMNS))
        .withColumn("text", redacted_text)
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence of at most 2,048 token ids, with the document segments it contains.

    A null or empty text produces only the end-of-sequence token. Duplicate rows are packed once per occurrence.
    """
    enable_memory_reuse(spark)
    return pack_documents(
        docs,
        Vocabulary.load(spark, BYTE_VOCABULARY),
        end_id=SEQUENCE_END_ID,
        rules=PACKING_CONFIG,
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each result to the shared checkpoint directory and reading it back."""
    checkpoint_dir = new_checkpoint_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
