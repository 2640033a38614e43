"""Score cases by eviction probability so that outreach can prioritise the highest-risk cases.

The model uses only features known before a hearing: the room, the claim, the parties and their attorneys.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    size,
    try_divide,
    when,
)

from docketry.functions import cells, parties
from docketry.functions.text import code, is_filled_in
from docketry.scratch import checkpoint

# Feature hashing fixes the number of weights regardless of the number of landlords.
_NUM_FEATURES = 1 << 16
# Inverse variance of the prior on each weight. At about 20 cases, a landlord's own rate gets half the weight.
_PRIOR_PRECISION = 4.0
# Claims are encoded as a log ratio to this amount, which decorrelates their weight from the intercept.
_TYPICAL_CLAIM_AMOUNT = 2000
# Each iteration scans the full training set, and the loss converges to four decimal places after about 20.
_MAX_ITERATIONS = 25
_NUM_RISK_BINS = 10_000


def _feature_columns() -> dict[str, Column]:
    claim_amount = cells.amount("total_amount").cast("double")
    num_tenants = size(parties.tenant_codes(parties.split_defendant_names("defendant")))
    return {
        "f_room": col("room"),
        "f_landlord": code("plaintiff"),
        "f_landlord_represented": is_filled_in("plaintiff_attorney").cast("double"),
        "f_tenant_represented": is_filled_in("defendant_attorney").cast("double"),
        "f_claim": when(claim_amount > 0, log(claim_amount / _TYPICAL_CLAIM_AMOUNT)),
        "f_no_claim": when(claim_amount > 0, 0.0).otherwise(1.0),
        "f_tenants": log(greatest(num_tenants, lit(1))),
    }


def train(cases: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the cases with a non-null ``evicted_flag``.

    One featureless row per class is added as a prior on the base rate, so empty or single-class training
    data still produces a model. Use ``save`` and ``PipelineModel.load`` to reuse it for later scoring.
    """
    features = _feature_columns()
    labelled = cases.filter(isnotnull("evicted_flag")).select(
        col("evicted_flag").cast("double").alias("label"),
        *[expr.alias(name) for name, expr in features.items()],
    )
    prior_rows = cases.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    training_data = checkpoint(
        labelled.unionByName(prior_rows, allowMissingColumns=True)
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    reg_param = _PRIOR_PRECISION / training_data.count()
    classifier = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=_MAX_ITERATIONS
    )
    return Pipeline(stages=[hasher, classifier]).fit(training_data)


def score(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Add a ``risk`` column with each case's predicted probability of eviction."""
    predictions = model.transform(cases.withColumns(_feature_columns()))
    return predictions.select(
        cases["*"], vector_to_array(col("probability"))[1].alias("risk")
    )


def evaluate_scores(scored_cases: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the cases with a known outcome.

    The ROC curve uses risk bins of width 0.0001, so its size does not grow with the number of cases.
    """
    risk_bins = (
        scored_cases.filter(isnotnull("evicted_flag"))
        .groupBy(floor(col("risk") * _NUM_RISK_BINS).alias("step"))
        .agg(
            count_if("evicted_flag").cast("double").alias("evicted"),
            count_if(~col("evicted_flag")).cast("double").alias("spared"),
            F.sum("risk").alias("risk"),
        )
    )
    positives = col("evicted")
    negatives = col("spared")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    num_cases = F.sum(positives + negatives)
    return risk_bins.withColumn("spared_below", negatives_below).agg(
        coalesce(num_cases, lit(0)).cast("long").alias("labelled_cases"),
        try_divide(
            F.sum(positives * col("spared_below")), F.sum(positives) * F.sum(negatives)
        ).alias("area_under_roc"),
        (F.sum("risk") / num_cases).alias("mean_risk"),
        (F.sum(positives) / num_cases).alias("eviction_share"),
    )
