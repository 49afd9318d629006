"""An MLlib evaluator for the weighted true-positive rate, for use with ``pyspark.ml.tuning``."""

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.operators.metrics import ranking_metrics


class WeightedTprEvaluator(Evaluator):
    """Compute weighted TPR from a binary classifier's ``probability``; NaN if a class is absent."""

    def __init__(self, key: str = "uid", label: str = "label"):
        super().__init__()
        self.key, self.label = key, label

    def _evaluate(self, dataset: DataFrame) -> float:
        score = vector_to_array("probability")[1].alias("score")
        scored_df = dataset.select(self.key, F.col(self.label).cast("int"), score)
        weighted_tpr = ranking_metrics(scored_df, self.key, self.label).first()[
            "weighted_tpr"
        ]
        return float("nan") if weighted_tpr is None else weighted_tpr
