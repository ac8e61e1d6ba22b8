"""Default-risk model: learn from finished loans, score the open ones.

Finished loans carry a label (fully paid = 0, charged off or defaulted = 1); open loans
are scored with the probability of the positive class. Training is Spark ML logistic
regression, whose gradient steps are distributed tree aggregations, so the training set
never has to fit on one machine. Features come from the export's text columns; missing
values become 0 with an indicator feature.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import decimal_text, integer_text
from ..session import checkpoint_root
from .loans import CLOSED_STATUS, DEFAULT_STATUSES, OPEN_STATUSES, distinct_loans

log = logging.getLogger(__name__)

GRADE_LETTERS = "ABCDEFG"
PURPOSE_SLOTS = 256
NUMERIC_FEATURES = ("int_rate", "grade_rank", "sub_grade_rank", "term_months", "amount",
                    "annual_income", "inquiries")


def loan_features(loans: DataFrame) -> DataFrame:
    """Numeric features with missing-value indicators, plus the loan purpose as text."""
    grade_rank = F.instr(F.lit(GRADE_LETTERS), F.col("grade"))
    sub_rank = F.when(F.col("sub_grade").rlike("^[A-G][1-5]$"),
                      F.instr(F.lit(GRADE_LETTERS), F.substring("sub_grade", 1, 1)) * 5
                      + F.substring("sub_grade", 2, 1).try_cast("int"))
    raw = {
        "int_rate": decimal_text(F.substring_index("int_rate", "%", 1)),
        "grade_rank": F.when((F.length("grade") == 1) & (grade_rank > 0), grade_rank),
        "sub_grade_rank": sub_rank,
        "term_months": integer_text(F.substring("term", 1, 3)),
        "amount": decimal_text("loan_amnt"),
        "annual_income": F.log1p(decimal_text("annual_inc")),
        "inquiries": integer_text("inq_last_6mths"),
    }
    cols = [F.col("loan_id"), F.col("loan_status"),
            F.coalesce(F.col("purpose"), F.lit("unknown")).alias("purpose")]
    for name, expr in raw.items():
        cols += [F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name),
                 expr.isNull().cast("double").alias(f"{name}_missing")]
    return loans.select(*cols)


def default_model_pipeline() -> Pipeline:
    """Purpose hashed to an indicator, feature assembly and logistic regression, unfitted."""
    hasher = FeatureHasher(inputCols=["purpose"], outputCol="purpose_vec", numFeatures=PURPOSE_SLOTS)
    inputs = [*NUMERIC_FEATURES, *[f"{n}_missing" for n in NUMERIC_FEATURES], "purpose_vec"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=0.001)
    return Pipeline(stages=[hasher, assembler, model])


def labelled_loans(loans: DataFrame) -> DataFrame:
    """Distinct finished loans with their label: 1 charged off or defaulted, 0 fully paid."""
    feats = loan_features(distinct_loans(loans))
    finished = feats.where(F.col("loan_status").isin(CLOSED_STATUS, *DEFAULT_STATUSES))
    return finished.withColumn(
        "label", F.col("loan_status").isin(*DEFAULT_STATUSES).cast("double"))


def train_default_model(loans: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on labelled loans only; return the model and its ROC AUC on those loans."""
    checkpoint_root(loans.sparkSession)
    labelled = labelled_loans(loans).checkpoint()  # read by every pass of the fit and the evaluation
    model = default_model_pipeline().fit(labelled)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(labelled))
    log.info("default model: area under ROC on labelled loans = %.4f", auc)
    return model, auc


def score_open_loans(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Probability of default for every distinct open loan."""
    open_rows = loan_features(distinct_loans(loans)).where(F.col("loan_status").isin(*OPEN_STATUSES))
    scored = model.transform(open_rows)
    return scored.select("loan_id",
                         vector_to_array("probability")[1].alias("default_probability"))
