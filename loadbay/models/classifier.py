"""Classifiers for token lists. Feature hashing gives each model a fixed size per class."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions import ColumnOrName
from loadbay.operators.tables import add_null_columns, project

_NUM_HASH_FEATURES = 2**15
_SMOOTHING = 0.05
# The model and each training step need 256 KB per class in a single process.
_MAX_CLASSES = 256


def normalise_text(text: ColumnOrName) -> Column:
    """Trim and case-fold text, so that even the German sharp s matches 'SS'. Null becomes ''."""
    return F.lower(F.upper(F.trim(F.coalesce(text, F.lit("")))))


def words(text: ColumnOrName) -> Column:
    """Split text into alphanumeric tokens."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def train(examples: DataFrame, overlapping: bool = False) -> PipelineModel | None:
    """Fit a classifier that predicts ``label`` from ``tokens``, with ``weight`` as sample weight.

    Returns ``None`` if there are no examples. Raises ``ValueError`` rather than dropping labels if
    there are more than ``_MAX_CLASSES``.

    Args:
        overlapping: Whether the tokens are correlated, as n-grams are. If so, logistic regression
            is used, because single-pass Naive Bayes would double-count the evidence.
    """
    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(examples)
    if not indexer_model.labels:
        return None
    if len(indexer_model.labels) > _MAX_CLASSES:
        raise ValueError(
            f"{len(indexer_model.labels)} labels are more than a model's {_MAX_CLASSES}"
        )
    if overlapping:
        estimator = LogisticRegression(
            family="multinomial", regParam=0.01, standardization=False, maxIter=40
        )
    else:
        estimator = NaiveBayes(smoothing=_SMOOTHING)
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        estimator.setLabelCol("class").setWeightCol("weight"),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer_model.transform(examples))


def classify(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``predicted`` and ``confidence``, both null if there is no model."""
    passthrough_df = df.drop("tokens")
    if model is None:
        return add_null_columns(
            passthrough_df, {"predicted": "string", "confidence": "double"}
        )
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return project(
        model.transform(df), *passthrough_df.columns, "predicted", confidence=confidence
    )


def add_partial_scores(
    model: PipelineModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Replace ``tokens``, a subset of an example's tokens, with the model's per-label logits."""
    scores = {output_column: vector_to_array(F.col("rawPrediction"))}
    return project(model.transform(df), *df.drop("tokens").columns, **scores)


def predict_from_partial_scores(
    model: PipelineModel, left: ColumnOrName, right: ColumnOrName
) -> Column:
    """Return the label ``classify`` would predict for the combined tokens of two scored subsets.

    Logits are linear in the tokens, so they are summed and the duplicated intercept is subtracted.
    """
    _, regression, decoder = model.stages
    intercepts = enumerate(regression.interceptVector.toArray().tolist())
    scores = F.array(
        *(F.get(left, i) + F.get(right, i) - intercept for i, intercept in intercepts)
    )
    best_position = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.element_at(F.lit(decoder.getLabels()), best_position)
