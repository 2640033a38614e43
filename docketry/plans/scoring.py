"""Train and save the eviction risk model, and publish its scores and evaluation metrics."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docketry.analytics import risk
from docketry.sources.store import Snapshot, TableStore

RISK_SCORES = "risk_scores"
RISK_QUALITY = "risk_quality"


def publish_scores(model: PipelineModel, cases: DataFrame, location: str) -> Snapshot:
    """Publish ``risk_scores`` for the cases and ``risk_quality`` metrics for those with a known outcome."""
    with TableStore(cases.sparkSession, location).transaction() as transaction:
        scores = risk.score(model, cases).select(
            "case_number", "hearing_date", "evicted_flag", "risk"
        )
        transaction.replace(RISK_SCORES, scores)
        transaction.replace(
            RISK_QUALITY, risk.evaluate_scores(transaction.read(RISK_SCORES))
        )
    return transaction


def train_and_score(
    cases: DataFrame, cutoff_date: date, model_path: str, location: str
) -> Snapshot:
    """Train on cases heard before ``cutoff_date``, save the model to a new path, and score cases from that date on."""
    model = risk.train(cases.filter(col("hearing_date") < cutoff_date))
    model.save(model_path)
    return publish_scores(
        model, cases.filter(col("hearing_date") >= cutoff_date), location
    )
