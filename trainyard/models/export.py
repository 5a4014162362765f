"""A trained model bundled with its fitted feature transform."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log

from trainyard.models.persistence import load_stage
from trainyard.models.transform import FeatureTransform
from trainyard.models.wide_deep import WideDeepModel
from trainyard.schema import FeatureSchema
from trainyard.sources import files

_SIGNATURE_FILE = "signature.json"
# Tree models can predict exactly 0 or 1. Clip class probabilities to this minimum to keep logits finite.
_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Signature:
    """The raw input signature of a model.

    ``label`` is the transformed label column. ``schema`` is used to decode raw example files.
    ``outcomes`` lists the features used only to derive the label, which are absent at serving time.
    """

    label: str
    schema: FeatureSchema = FeatureSchema()
    outcomes: tuple[str, ...] = ()

    @property
    def serving_schema(self) -> FeatureSchema:
        return self.schema.without(*self.outcomes)

    def save(self, spark: SparkSession, path: str) -> None:
        fields = {
            "label": self.label,
            "outcomes": self.outcomes,
            "schema": self.schema.to_json(),
        }
        files.write_bytes_atomic(
            spark, f"{path}/{_SIGNATURE_FILE}", json.dumps(fields, indent=2).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Signature:
        fields = files.read_json(spark, f"{path}/{_SIGNATURE_FILE}")
        return cls(
            fields["label"],
            FeatureSchema.from_json(fields["schema"]),
            tuple(fields["outcomes"]),
        )


@dataclass(frozen=True)
class ModelExport:
    """A model bundle that accepts raw rows, so scoring and evaluation use the training preprocessing."""

    transform: FeatureTransform
    model: Model
    signature: Signature

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Add transformed features and model outputs to an unlabelled batch or streaming DataFrame."""
        return self._with_scores(
            self.transform.without(self.signature.label).transform(raw_df)
        )

    def score_labelled(self, raw_df: DataFrame) -> DataFrame:
        """Score rows as in ``score``, and also compute the label column."""
        return self._with_scores(self.transform.transform(raw_df))

    def predictions(self, raw_df: DataFrame) -> DataFrame:
        """Return predictions for evaluation: scorable rows only, with the label copied to ``label``."""
        return self.predictions_of_transformed(self.transform.transform(raw_df))

    def predictions_of_transformed(self, df: DataFrame) -> DataFrame:
        if isinstance(self.model, WideDeepModel):
            # Filter on the inputs, because filtering on the score would run inference twice.
            df = df.where(self.model.inputs.is_usable())
        scored_df = self._with_scores(df)
        return scored_df.withColumn("label", scored_df[self.signature.label])

    def save(self, spark: SparkSession, path: str) -> None:
        self.transform.write().session(spark).save(f"{path}/transform")
        self.model.write().session(spark).save(f"{path}/model")
        self.signature.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelExport:
        transform, model = (
            load_stage(spark, f"{path}/{subdir}") for subdir in ("transform", "model")
        )
        return cls(transform, model, Signature.load(spark, path))

    def _with_scores(self, df: DataFrame) -> DataFrame:
        """Apply the model, adding scalar logit, probability and prediction for MLlib binary classifiers."""
        scored_df = self.model.transform(df)
        final_stage = get_final_stage(self.model)
        if (
            not isinstance(final_stage, ProbabilisticClassificationModel)
            or final_stage.numClasses != 2
        ):
            return scored_df
        probs = vector_to_array(final_stage.getProbabilityCol())
        if (
            isinstance(final_stage, LogisticRegressionModel)
            and final_stage.getFamily() != "multinomial"
        ):
            logit = vector_to_array(final_stage.getRawPredictionCol())[1]
        else:
            negative_prob, positive_prob = (
                greatest(probs[i], lit(_MIN_PROBABILITY)) for i in (0, 1)
            )
            logit = log(positive_prob / negative_prob)
        prediction = col(final_stage.getPredictionCol()).cast("bigint")
        return scored_df.withColumns(
            {"logit": logit, "probability": probs[1], "prediction": prediction}
        )


def get_final_stage(model: Model) -> Model:
    return (
        get_final_stage(model.stages[-1]) if isinstance(model, PipelineModel) else model
    )
