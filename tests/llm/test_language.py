"""Test that the language identification model trains, scores full texts and generalizes to unseen documents."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from geomerge.llm.byte_network import PADDING_BYTE, ByteNetwork, NetworkConfig
from geomerge.llm.language import LanguageModel, train_language_model
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import make_df


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, NetworkConfig(window_bytes=12, filters_per_width=2))
    network.output += rng.normal(size=network.output.shape)
    for name in ("embedding", "filters", "thresholds", "output", "priors"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows = rng.integers(0, 9, (5, 12), np.uint8)
    labels = rng.integers(0, 3, 5)

    def loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        step = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        base_loss = loss()
        weights += step
        assert gradient.any() and np.isclose(
            loss() - base_loss, (gradient * step).sum(), rtol=1e-3, atol=0
        )
        weights -= step


def test_predict_scores_full_text_and_returns_und_without_letters(spark):
    rng = random.Random(9)
    config = NetworkConfig(steps=150)
    alphabets = {"latin": "abcdef", "greek": "αβγδεζ", None: "uvwxyz"}
    rows = [
        (random_text(rng, 60, letters), lang)
        for lang, letters in alphabets.items()
        for _ in range(20)
    ]
    train_df = with_conflicting_columns(
        make_df(
            spark, [*rows, (None, "none"), ("123", "none")], "text string, lang string"
        )
    )
    model = train_language_model(train_df, max_windows=60, design=config)
    assert model.languages == ("greek", "latin")
    repartitioned_model = train_language_model(
        train_df.repartition(3), max_windows=60, design=config
    )
    assert np.array_equal(model.network.filters, repartitioned_model.network.filters)

    mostly_greek = (
        f"{random_text(rng, 20_000, 'abcdef')} {random_text(rng, 40_000, 'αβγδεζ')}"
    )
    texts = ["fade", "fade", mostly_greek, None, "", "12 + 3 😀"]
    predictions = [
        row[0]
        for row in documents(spark, texts)
        .select(model.predict(F.col("text")))
        .collect()
    ]
    assert [pred.lang for pred in predictions] == [
        "latin",
        "latin",
        "greek",
        "und",
        "und",
        "und",
    ]
    assert 0.7 < predictions[2].score < 0.85 and [
        pred.score for pred in predictions[3:]
    ] == [0, 0, 0]


def test_save_and_load_preserve_predictions(spark, new_output):
    docs_df = make_df(
        spark,
        [("a faded cafe", "latin"), ("αβγ δεζ", "greek"), (None, None)],
        "text string, lang string",
    )
    model = train_language_model(
        docs_df, design=NetworkConfig(window_bytes=16, filter_widths=(1, 4), steps=20)
    )
    model.save(spark, path := new_output())
    loaded = LanguageModel.load(spark, path)
    assert (loaded.languages, loaded.network.design) == (
        model.languages,
        model.network.design,
    )
    before, after = zip(
        *docs_df.select(
            model.predict(F.col("text")), loaded.predict(F.col("text"))
        ).collect()
    )
    assert before == after and [pred.lang for pred in after] == [
        "latin",
        "greek",
        "und",
    ]


def test_model_trained_without_labels_predicts_und(spark):
    docs_df = make_df(spark, [("some words", None)], "text string, lang string")
    assert docs_df.select(train_language_model(docs_df).predict(F.col("text"))).first()[
        0
    ] == ("und", 0)


def test_forward_pass_matches_naive_implementation():
    rng = np.random.default_rng(1)
    config = NetworkConfig(window_bytes=9, filters_per_width=2)
    network = ByteNetwork(3, config)
    window = rng.integers(0, 255, 9, np.uint8)
    for weights in (network.thresholds, network.output, network.priors):
        weights += rng.normal(size=weights.shape)
    logits = network.priors.astype(float)
    padded = [*window, *[PADDING_BYTE] * 4]
    for filter_idx, width in enumerate(np.repeat(config.filter_widths, 2)):
        kernel = network.filters[:, filter_idx].reshape(-1, config.embedding_size)
        max_pooled = max(
            sum(kernel[i] @ network.embedding[padded[pos + i]] for i in range(width))
            for pos in range(9)
        )
        logits += (
            max(max_pooled + network.thresholds[filter_idx], 0)
            * network.output[filter_idx]
        )
    assert np.allclose(
        network.probabilities(window[None])[0],
        np.exp(logits) / np.exp(logits).sum(),
        rtol=1e-4,
    )


def test_predict_breaks_ties_alphabetically(spark):
    untrained = LanguageModel(("aa", "bb"), ByteNetwork(2, NetworkConfig()))
    assert documents(spark, ["any text"]).select(
        untrained.predict(F.col("text"))
    ).first()[0] == ("aa", 0.5)


def test_trains_with_high_label_cardinality(spark):
    docs_df = spark.range(1500).selectExpr("'text ' || id AS text", "'l' || id AS lang")
    model = train_language_model(docs_df, design=NetworkConfig(steps=5))
    assert (
        len(model.languages) == 1500
        and docs_df.select(model.predict(F.col("text"))).first()[0].lang
        in model.languages
    )
