"""Predict load duration and failure probability from the log of past loads.

Both jobs train on the loads that started before a cutoff, save the model as a small table in the store at
``output`` (by default a new store in the shared folder), and use that table to score the remaining loads.
"""

import itertools
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomerge.functions.sql import Sql, double, to_aliased_columns
from geomerge.plans.checkpoints import Measured, materialize, materialize_with_stats
from geomerge.plans.windows import with_row_number
from geomerge.sinks.store import TableStore
from geomerge.sources.load_log import (
    START_TIME_ORDER,
    FAILED,
    IS_TIMED,
    SUCCESS,
    read_loads,
)

TRAINING_CUTOFF = datetime(2024, 4, 15, tzinfo=UTC)
DURATION_MODEL = "duration_model"
FAILURE_MODEL = "failure_model"

_IRLS_ITERATIONS = 3
_CATEGORICAL_FEATURES = {
    "feed": "'feed ' || feed_id",
    "kind": "'operation ' || operation",
}
_NUMERIC_FEATURES = {
    "log_bytes": "coalesce(log1p(greatest(payload_bytes, 0)), 0)",
    "unknown_size": "double(payload_bytes IS NULL)",
    "is_retry": "double(earlier_attempts > 0)",
    "log_attempts": "log1p(earlier_attempts)",
}
_PRIOR_PRECISION = 4.0
_MAX_LOG_ODDS = 7
_INTERCEPT = "intercept"


def predict_load_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the actual and predicted duration of each successful load since the cutoff."""
    loads = read_loads(
        spark,
        data_dir,
        "started_at",
        "operation",
        "records",
        "duration_ms",
        where=IS_TIMED,
    )
    model = fit_duration_model(loads.where(_started_before(cutoff)))
    saved_model = TableStore.at(spark, output).save(DURATION_MODEL, model)
    return with_predicted_ms(
        loads.where(f"NOT {_started_before(cutoff)}"), saved_model
    ).selectExpr("load_id", "duration_ms", "predicted_ms")


def fit_duration_model(loads: DataFrame) -> DataFrame:
    """Fit a fixed cost plus a per-record cost for each operation, and a global fit stored under a null operation.

    Runs a few rounds of iteratively reweighted least squares (IRLS) with inverse residuals as weights. This
    approximates least absolute deviations regression, which is robust to outliers such as a stalled load.
    """
    samples = materialize(
        loads.selectExpr(
            "explode(array(operation, NULL)) AS operation", "records", "duration_ms"
        )
    )
    model = _fit_weighted_least_squares(samples, "1D")
    for _ in range(_IRLS_ITERATIONS):
        coefficients = model.join_side.withColumnRenamed("operation", "fitted")
        residual = "abs(duration_ms - fixed_ms - ms_per_record * records)"
        with_coefficients = samples.join(coefficients, F.expr("operation <=> fitted"))
        model = _fit_weighted_least_squares(
            with_coefficients, f"1 / greatest({residual}, 0.05 * abs(duration_ms), 1)"
        )
    return model.df


def with_predicted_ms(loads: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` based on each load's ``operation`` and ``records`` count, either of which may be null."""
    coefficients = model.selectExpr(
        "operation", "struct(fixed_ms, ms_per_record, typical_ms) AS own"
    )
    global_coefficients = (
        coefficients.where("operation IS NULL").selectExpr("own").scalar()
    )
    prediction = (
        "coalesce(line.fixed_ms + line.ms_per_record * records, line.typical_ms)"
    )
    return (
        loads.join(coefficients, "operation", "left")
        .withColumn("line", F.coalesce("own", global_coefficients))
        .selectExpr(*loads.columns, f"greatest({prediction}, 0D) AS predicted_ms")
    )


def predict_load_failure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the actual outcome and predicted failure probability of each finished load since the cutoff."""
    attempts = read_loads(
        spark,
        data_dir,
        "feed_id",
        "file_name",
        "started_at",
        "operation",
        "payload_bytes",
        "status",
    )
    finished = materialize(
        with_row_number(
            materialize(attempts),
            START_TIME_ORDER,
            "earlier_attempts",
            ["feed_id", "file_name"],
        )
        .where(f"status IN ('{SUCCESS}', '{FAILED}')")
        .selectExpr("* EXCEPT (file_name, status)", f"status = '{FAILED}' AS failed")
    )
    model = fit_failure_model(finished.where(_started_before(cutoff)))
    saved_model = TableStore.at(spark, output).save(FAILURE_MODEL, model)
    scored = with_failure_probability(
        finished.where(f"NOT {_started_before(cutoff)}"), saved_model
    )
    return scored.selectExpr("load_id", "failed", "probability")


def fit_failure_model(loads: DataFrame) -> DataFrame:
    """Fit a logistic regression that predicts ``failed``, and return the ``weight`` of each ``term``.

    Features are derived from ``feed_id``, ``operation``, ``payload_bytes`` and ``earlier_attempts``.
    """
    feature_exprs = (
        f"{expr} AS {name}"
        for name, expr in {**_CATEGORICAL_FEATURES, **_NUMERIC_FEATURES}.items()
    )
    examples = loads.selectExpr(*feature_exprs, "double(failed) AS label")
    # Add one synthetic example per class so the fit is defined even if the log has a single class or is empty.
    labels = loads.sparkSession.range(0, 2, numPartitions=1)
    synthetic = labels.selectExpr(
        *(f"'no {name}'" for name in _CATEGORICAL_FEATURES),
        *["0D"] * len(_NUMERIC_FEATURES),
        "id",
    )
    training = materialize_with_stats(examples.union(synthetic))

    index_columns, one_hot_columns = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCols=index_columns,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
        VectorAssembler(
            inputCols=[*one_hot_columns, *_NUMERIC_FEATURES], outputCol="features"
        ),
        LogisticRegression(regParam=_PRIOR_PRECISION / training.rows, tol=1e-4),
    ]
    indexer, *_, regression = Pipeline(stages=stages).fit(training.df).stages
    terms = [*itertools.chain(*indexer.labelsArray), *_NUMERIC_FEATURES, _INTERCEPT]
    weights = [*regression.coefficients.toArray(), regression.intercept]
    return loads.sparkSession.createDataFrame(
        pa.table({"term": terms, "weight": weights})
    )


def with_failure_probability(loads: DataFrame, model: DataFrame) -> DataFrame:
    """Add the failure ``probability``, which is strictly between 0 and 1 even for null inputs and unseen feeds."""
    numeric_terms = {**_NUMERIC_FEATURES, _INTERCEPT: "1"}
    coefficients = dict(model.where(F.col("term").isin(*numeric_terms)).collect())
    log_odds_terms = [
        f"{double(coefficients[name])} * {expr}" for name, expr in numeric_terms.items()
    ]
    scored = loads
    for name, term in _CATEGORICAL_FEATURES.items():
        weights = model.selectExpr(f"term AS {name}_term", f"weight AS {name}_weight")
        scored = scored.join(weights, F.expr(f"{name}_term = {term}"), "left")
        log_odds_terms.append(f"coalesce({name}_weight, 0)")
    clipped_log_odds = f"least(greatest({' + '.join(log_odds_terms)}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})"
    return scored.selectExpr(
        *loads.columns, f"1 / (1 + exp(-{clipped_log_odds})) AS probability"
    )


def _started_before(cutoff: datetime) -> Sql:
    return f"started_at < timestamp '{cutoff.isoformat()}'"


def _fit_weighted_least_squares(samples: DataFrame, weight: Sql) -> Measured:
    moments = {
        "x": "records",
        "y": "duration_ms",
        "xx": "records * records",
        "xy": "records * duration_ms",
    }
    return materialize_with_stats(
        samples.selectExpr("operation", "records", "duration_ms", f"{weight} AS weight")
        .groupBy("operation")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"sum(weight * {expr}) / sum(weight)"
                    for name, expr in moments.items()
                }
            )
        )
        .selectExpr(
            "operation",
            "if(xx - x * x > 1e-9 * xx, (xy - x * y) / (xx - x * x), 0) AS ms_per_record",
            "y - ms_per_record * x AS fixed_ms",
            "y AS typical_ms",
        )
    )
