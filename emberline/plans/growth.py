"""Job that trains a model on two editions to predict which polygons without housing will gain it."""

from __future__ import annotations

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.cover import is_fuel, is_housing
from emberline.functions.sql import aggregate, clamp, double
from emberline.operators.outlines import with_measures
from emberline.operators.spatial_join import proximity_join
from emberline.plans.analysis import Analysis
from emberline.plans.editions import EDITIONS, Editions
from emberline.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
)
from emberline.sources.store import TableSet

logger = logging.getLogger(__name__)

NUM_FOLDS = 5
NEIGHBOURHOOD_M = 100.0
SCORE_DECIMALS = 6
# The first digit of a cover code is its main class.
COVER_CLASSES = {"built": 1, "farmed": 2, "natural": 3}

_NO_FOLD = -1
_LABEL_EXPR = "double(gained_housing) AS label"
_COVER_FEATURES = (*(f"{name}_share" for name in COVER_CLASSES), "fuel_share")
_SHAPE_FEATURES = {
    "log_area": "ln(1D + area_m2)",
    "compactness": "isoperimetric_quotient",
}
_NEIGHBOUR_FEATURES = {
    "borders_housing": "double(min(distance_m) = 0)",
    "log_bordering_housing": "ln(1D + count_if(distance_m = 0))",
    "log_near_housing": "ln(1D + count(*))",
    "log_near_housing_ha": "ln(1D + greatest(0D, sum(accum_pop_ha)))",
    "densest_neighbour": f"{clamp('max(accum_pop_rel_area)', '0D', '100D')} / 100",
}
FEATURES = (*_COVER_FEATURES, *_SHAPE_FEATURES, *_NEIGHBOUR_FEATURES)


def predict_new_housing(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    out: str | None = None,
    editions: Editions = EDITIONS,
) -> DataFrame:
    """Predict the probability that each polygon without housing has housing in the later edition.

    Features use only the earlier edition. Scores are out-of-fold predictions from cross-validated
    logistic regression. Held-out metrics are written to ``quality``, and the coefficients of a final
    model trained on all rows are written to ``model``.
    """
    examples = checkpoint(
        _build_training_examples(
            Analysis(spark, location, config, editions[0]), editions[1]
        )
    )
    fold_counts = aggregate(
        examples, ["fold"], "count(*) AS polygons", "count_if(gained_housing) AS gained"
    ).collect()

    def count_excluding_fold(fold: int) -> list[int]:
        return [
            sum(row[name] for row in fold_counts if row["fold"] != fold)
            for name in ("polygons", "gained")
        ]

    fit_tasks = (
        partial(
            _fit_model, examples.where(f"fold != {fold}"), *count_excluding_fold(fold)
        )
        for fold in (*range(NUM_FOLDS), _NO_FOLD)
    )
    *fold_models, final_model = run_concurrently(spark, *fit_tasks)
    log_odds_exprs = (
        " + ".join(f"{double(weight)} * {term}" for term, weight in model.items())
        for model in fold_models
    )
    score_expr = f"round(1D / (1D + exp(-array({', '.join(log_odds_exprs)})[fold])), {SCORE_DECIMALS}) AS score"
    predictions = examples.selectExpr("*", "1D AS intercept").selectExpr(
        "id_polygon", "fold", "gained_housing", score_expr
    )

    tables = TableSet(spark, out or new_scratch_path(spark, "growth"))
    coefficients_df = create_small_dataframe(
        spark, final_model.items(), "term string, weight double"
    )
    tables.write_all(
        {
            "model": coefficients_df,
            "quality": _evaluate_model(predictions, *count_excluding_fold(_NO_FOLD)),
        }
    )
    tables.publish()
    return predictions


def _fit_model(examples: DataFrame, polygons: int, gained: int) -> dict[str, float]:
    """Fit a logistic regression and return its weights by term, using the smoothed base rate for single-class data."""
    # Import lazily: MLlib loads pandas on the driver, which other jobs do not need.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    if gained in (0, polygons):
        return {
            "intercept": math.log((gained + 1) / (polygons - gained + 1))
        } | dict.fromkeys(FEATURES, 0.0)
    train_df = examples.select(
        array_to_vector(array(*FEATURES)).alias("features"), F.expr(_LABEL_EXPR)
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    return {"intercept": model.intercept} | dict(
        zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    )


def _evaluate_model(predictions: DataFrame, polygons: int, gained: int) -> DataFrame:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = None
    if 0 < gained < polygons:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            predictions.selectExpr("score", _LABEL_EXPR)
        )
    logger.info(
        "Held-out area under the ROC curve: %s (%d of %d polygons gained housing)",
        auc,
        gained,
        polygons,
    )
    return create_small_dataframe(
        predictions.sparkSession,
        [(polygons, gained, auc)],
        "polygons bigint, gained bigint, auc double",
    )


def _build_training_examples(baseline: Analysis, later_edition: int) -> DataFrame:
    has_housing = f"count_if({is_housing(baseline.config)}) > 0"
    cover_conditions = [
        *(f"id_coberturas DIV 100 = {digit}" for digit in COVER_CLASSES.values()),
        is_fuel(baseline.config),
    ]
    share_exprs = (
        f"{clamp(f'sum(IF({condition}, superf_por, NULL))', '0D', '100D')} / 100 AS {name}"
        for name, condition in zip(_COVER_FEATURES, cover_conditions, strict=True)
    )
    cover_features = aggregate(
        baseline.cover, ["id_polygon"], f"{has_housing} AS had_housing", *share_exprs
    )
    labels = aggregate(
        baseline.inputs.cover(later_edition),
        ["id_polygon"],
        f"{has_housing} AS gained_housing",
    )
    candidates = cover_features.where("NOT had_housing").join(labels, "id_polygon")
    candidate_polygons = checkpoint(baseline.outlines.join(candidates, "id_polygon"))

    housing = baseline.housing.withColumnRenamed("id_polygon", "pop_polygon")
    neighbour_pairs = proximity_join(
        housing,
        candidate_polygons.select("id_polygon", "geom"),
        NEIGHBOURHOOD_M,
        ["distance_m"],
    )
    neighbour_features = aggregate(
        neighbour_pairs,
        ["id_polygon"],
        *(f"{expr} AS {name}" for name, expr in _NEIGHBOUR_FEATURES.items()),
    )
    fold_key = (
        "xxhash64(id_polygon)"
        if ("id_polygon", "string") in candidate_polygons.dtypes
        else "id_polygon"
    )
    return (
        with_measures(candidate_polygons)
        .join(neighbour_features, "id_polygon", "left")
        .selectExpr(
            "id_polygon",
            f"int(pmod({fold_key}, {NUM_FOLDS})) AS fold",
            "gained_housing",
            *(
                f"coalesce({_SHAPE_FEATURES.get(name, name)}, 0D) AS {name}"
                for name in FEATURES
            ),
        )
    )
