"""Language identification with a byte-level convolutional network trained on labelled documents."""

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomerge.files import Folder
from geomerge.llm.arrays import flatten_binary_array, lengths_to_offsets
from geomerge.llm.byte_network import PADDING_BYTE, ByteNetwork, NetworkConfig
from geomerge.llm.noise import generate_noise_texts
from geomerge.llm.tasks import BATCH_BYTES, column, ship_package, iter_text_slices
from geomerge.plans.checkpoints import materialize_with_stats
from geomerge.plans.joins import lookup

UNDETERMINED = "und"
"""The language code for a text with no letters."""

MAX_TRAINING_WINDOWS = 40_000
"""The default maximum size of the training sample, in windows: 5 MB of text."""

LETTER_PATTERN = r"\p{L}"
"""A text must contain a match of this pattern to be assigned a language."""

_FEW_CLASSES = 64
_SAMPLING_RESOLUTION = 2**40
_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the language labels and a network of about 20 kB.

    The network may have one extra class, for text in none of the known languages.
    """

    languages: tuple[str, ...]
    network: ByteNetwork

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model from a directory. Its predictions are identical to those of the saved model."""
        state = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        config = NetworkConfig(**state["design"])
        network = ByteNetwork(
            len(state["weights"][-1]),
            replace(config, filter_widths=tuple(config.filter_widths)),
        )
        for weights, values in zip(network.weights, state["weights"], strict=True):
            weights[...] = values
        return cls(tuple(state["languages"]), network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for use on unlabelled corpora. The directory must not already contain a model."""
        weights = [values.tolist() for values in self.network.weights]
        state = {
            "languages": self.languages,
            "design": asdict(self.network.design),
            "weights": weights,
        }
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(state))

    def predict(self, text: Column) -> Column:
        """Return a struct of the text's predicted ``lang`` and its ``score``, the mean probability over all bytes.

        Null texts and texts with no letters get ``und`` with score 0, as does every text if the model has no
        languages. Ties are broken by language name. The prediction depends only on the text. A task needs memory of
        a few tens of times the size of a single text.
        """

        @F.arrow_udf("struct<lang: string, score: double>")
        def identify(texts: pa.Array) -> pa.Array:
            label_ids = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            if self.languages:
                for batch in iter_text_slices(
                    texts,
                    BATCH_BYTES
                    * _FEW_CLASSES
                    // max(len(self.languages), _FEW_CLASSES),
                ):
                    probs = self._shares(texts[batch])
                    label_ids[batch], scores[batch] = probs.argmax(axis=1), np.minimum(
                        probs.max(axis=1), 1
                    )
            label_ids[scores == 0] = len(self.languages)
            labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
            return pa.StructArray.from_arrays(
                [labels, pa.array(scores)], ["lang", "score"]
            )

        ship_package(SparkSession.active())
        return identify(F.when(text.rlike(LETTER_PATTERN), text.cast("string")))

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as a byte-weighted mean over its windows, or zeros if empty."""
        windows, window_lengths, text_indices = _to_byte_windows(
            texts, self.network.design.window_bytes
        )
        weighted_probs = (
            self.network.probabilities(windows)[:, : len(self.languages)]
            * window_lengths[:, None]
        )
        sums = np.stack(
            [
                np.bincount(text_indices, language_probs, len(texts))
                for language_probs in weighted_probs.T
            ],
            axis=1,
        )
        return (
            sums
            / np.maximum(np.bincount(text_indices, window_lengths, len(texts)), 1)[
                :, None
            ]
        )


def train_language_model(
    docs: DataFrame,
    *,
    max_windows: int = MAX_TRAINING_WINDOWS,
    design: NetworkConfig = NetworkConfig(),
    open_set: bool = False,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on at most ``max_windows`` windows, sampled from all parts of all texts and balanced by language.

    Rows with a null label or a text with no letters are ignored, as are other columns. Duplicate texts count once.
    Empty input gives a model with no languages. Sampling is based on text hashes, so the model does not depend on
    row order or partitioning. The model's languages are the labels in the sample, with no limit on their number.

    :param open_set: also train a noise class on random strings in all scripts. Without it, a text's language scores
        sum to one even if it is in none of the languages.
    """
    width = design.window_bytes
    labelled = (
        docs.select(
            column(label_column).cast("string").alias("lang"),
            column(text_column).cast("string").alias("text"),
        )
        .where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN))
        .withColumn("windows", F.ceil(F.octet_length("text") / width).cast("int"))
    )
    totals = materialize_with_stats(
        labelled.groupBy("lang").agg(
            F.sum("windows").alias("total"), F.count("*").alias("texts")
        )
    )
    sampling_threshold = (
        _SAMPLING_RESOLUTION * max_windows / max(totals.rows, 1) / F.col("total")
    )
    sampled_windows = (
        lookup(labelled, totals, ["lang"], "inner", counts="texts")
        .withColumns({"content": F.xxhash64("text"), "chance": sampling_threshold})
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .withColumn(
            "draw",
            F.pmod(F.xxhash64("content", "number"), F.lit(_SAMPLING_RESOLUTION))
            / F.col("chance"),
        )
        .where("draw < 1")
    )
    window = F.substring(
        F.col("text").cast("binary"), F.col("number") * width + 1, width
    ).alias("window")
    sample = (
        sampled_windows.select("draw", "lang", window)
        .distinct()
        .orderBy("draw", "lang")
        .limit(max_windows)
        .toArrow()
    )
    languages = tuple(sorted(sample["lang"].unique().to_pylist()))
    model = LanguageModel(languages, ByteNetwork(len(languages) + open_set, design))
    if languages:
        windows = _to_byte_windows(sample["window"].combine_chunks(), width)[0]
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        if open_set:
            noise = _to_byte_windows(
                pa.array(generate_noise_texts(design.seed)), width
            )[0]
            windows = np.vstack([windows, noise])
            labels = np.append(labels, np.full(len(noise), len(languages)))
        model.network.fit(windows, labels)
    return model


def _to_byte_windows(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded byte windows. Return the windows, their unpadded lengths and their text indices."""
    data, offsets = flatten_binary_array(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // width)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_lengths = np.minimum(
        lengths[text_indices]
        - (
            np.arange(len(text_indices))
            - lengths_to_offsets(window_counts)[text_indices]
        )
        * width,
        width,
    )
    windows = np.full((len(text_indices), width), PADDING_BYTE, np.uint8)
    windows[
        np.arange(width, dtype=np.int32) < window_lengths[:, None].astype(np.int32)
    ] = data
    return windows, window_lengths, text_indices
