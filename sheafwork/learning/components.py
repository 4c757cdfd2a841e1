"""Predict an upload's component from its headers, and a file's component from its name and size."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.text import file_extension
from sheafwork.learning import TRAINING_END
from sheafwork.operators.parsing import header_names
from sheafwork.plans.consolidation import Consolidation
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Source
from sheafwork.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

# Feature hashing bounds the model size without dropping any tokens.
_NUM_FEATURES = 1 << 15


def classify(df: DataFrame) -> DataFrame:
    """Fit a logistic regression on the rows whose ``row_role`` is ``train``, and predict all others.

    Training examples are deduplicated, so repeated submissions from one center
    neither bias the model nor slow down training.

    Args:
        df: Rows with ``row_role``, an array of ``tokens`` and, where known, ``actual_component``.

    Returns:
        The non-training rows with ``predicted_component``, which is null if there is no training data.
    """
    df, metrics = materialize_with_metrics(
        df, examples=F.expr("count_if(row_role = 'train')")
    )
    inference_df = df.filter("row_role <> 'train'")
    if not metrics["examples"]:
        return inference_df.drop("tokens").withColumn(
            "predicted_component", F.expr("string(NULL)")
        )

    train_df = materialize(
        df.filter("row_role = 'train'").select("tokens", "actual_component").distinct()
    )
    stages = [
        StringIndexer(
            inputCol="actual_component",
            outputCol="label",
            stringOrderType="alphabetAsc",
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        # Without standardization, rare tokens are regularized the most; they tend to be batch-specific noise.
        LogisticRegression(
            family="multinomial", regParam=0.001, standardization=False, maxIter=20
        ),
    ]
    label_indexer, hashing_tf, model = Pipeline(stages=stages).fit(train_df).stages
    if model.numClasses <= 2:
        # A binary model's training summary references the non-serializable session; save and reload to drop it.
        model_path = f"{create_scratch_folder(df.sparkSession, 'model')}/classifier"
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_component",
        labels=label_indexer.labels,
    )
    predictions = label_decoder.transform(
        model.transform(hashing_tf.transform(inference_df))
    )
    return predictions.select(
        *inference_df.drop("tokens").columns, "predicted_component"
    )


def predict_manifest_component(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    until: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the component of each rejected upload using only its header names.

    Valid uploads before ``until`` form the training set. Later valid uploads are returned as
    ``test`` rows for evaluating prediction accuracy.
    """
    consolidation = Consolidation(spark, source, settings)
    row_role = (
        F.when(F.expr("status <> 'ok'"), "rejected")
        .when(F.col("uploaded_at") < until, "train")
        .otherwise("test")
    )
    uploads = (
        consolidation.judge(consolidation.uploads)
        .filter("NOT malformed")
        .select(
            "manifest_id",
            "version_number",
            row_role.alias("row_role"),
            F.expr("IF(status = 'ok', lower(component), NULL) AS actual_component"),
            header_names().alias("tokens"),
        )
    )
    return classify(uploads.filter("size(tokens) > 0").distinct())


def predict_file_component(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    until: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the component of each file not listed in a manifest, using its name and size.

    Listed files created before ``until`` form the training set, and later ones are returned as
    ``test`` rows. Files listed under multiple components have ambiguous labels and are excluded.
    """
    consolidation = Consolidation(spark, source, settings)
    file_labels = consolidation.file_records.groupBy("entity_id").agg(
        F.expr("min(component) AS actual_component"),
        F.expr("min(component) <> max(component) AS ambiguous"),
    )
    row_role = (
        F.when(F.isnull("actual_component"), "unlisted")
        .when(F.col("created_on") < until, "train")
        .otherwise("test")
    )
    files = consolidation.data_files.join(file_labels, "entity_id", "left").filter(
        "ambiguous IS NOT TRUE"
    )
    return classify(
        files.select(
            "entity_id",
            row_role.alias("row_role"),
            "actual_component",
            _file_tokens().alias("tokens"),
        )
    )


def _file_tokens() -> Column:
    """Build feature tokens: the words in a file's name, plus its extension crossed with log2 and log8 size buckets."""
    name_tokens = F.regexp_extract_all(
        F.expr("lower(coalesce(entity_name, ''))"), F.lit(r"\p{L}+"), 0
    )
    size_tokens = [
        F.concat_ws(
            f":{base}^",
            file_extension("entity_name"),
            F.expr(f"string(floor(log({base}, file_size)))"),
        )
        for base in (2, 8)
    ]
    return F.concat(name_tokens, F.array(*size_tokens))
