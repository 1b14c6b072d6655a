"""Logistic regression model that predicts late reporting from incident attributes."""

import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from blotter.functions.codes import age_group, fill_missing
from blotter.functions.times import hour_of_day, report_delay_days
from blotter.operators.incidents import incidents_with_first_id
from blotter.plans.reports.delays import filter_valid_delays
from blotter.runs import as_date
from blotter.scratch import materialize
from blotter.workspace import JobResult, Workspace

# Standard deviation of the Gaussian prior on each coefficient, in log-odds. A fixed prior shrinks
# the coefficients of rare districts and premises, and has less effect as the training set grows.
_PRIOR_STDDEV = 0.5
_NUM_HASH_BUCKETS = 2**16


def score_late_reports(
    staged: DataFrame,
    workspace: Workspace,
    train_before: date | str,
    late_after_days: int = 7,
    tolerance: float = 1e-4,
    max_passes: int = 1_000,
) -> JobResult:
    """Train on incidents that occurred before ``train_before`` and score those from that date on.

    Returns ``first_id``, ``is_late`` and ``late_probability`` for each scored incident. Training
    stops once the loss improves by less than ``tolerance``. The job metrics include the iteration
    count, whether training converged within ``max_passes``, and the saved model's path.

    If the training set lacks either class, no model is fitted and every incident is scored with
    the training base rate, or 0.5 if the training set is empty.
    """
    features = _build_features()
    examples = materialize(
        incidents_with_first_id(
            filter_valid_delays(staged),
            *(
                fill_missing(value.cast("string")).alias(name)
                for name, value in features.items()
            ),
            (report_delay_days() > late_after_days).alias("is_late"),
            (col("date_occ") < as_date(train_before)).alias("is_training"),
        )
    )
    train_df = examples.filter("is_training").withColumn(
        "label", col("is_late").cast("double")
    )
    scoring_df = examples.filter(~col("is_training"))
    train_count, late_count = train_df.agg(count("*"), count_if("is_late")).first()

    probability = lit(late_count / train_count if train_count else 0.5)
    metrics = {}
    if 0 < late_count < train_count:
        # Feature hashing bounds the model size and handles unseen values. Empty buckets would
        # keep a zero weight, so drop them to avoid sending them on every iteration.
        hasher = FeatureHasher(
            inputCols=[*features], outputCol="slots", numFeatures=_NUM_HASH_BUCKETS
        )
        (bucket_counts,) = (
            hasher.transform(train_df).agg(Summarizer.numNonZeros(col("slots"))).first()
        )
        used_buckets = bucket_counts.toArray().nonzero()[0].tolist()
        slicer = VectorSlicer(
            inputCol="slots", outputCol="features", indices=used_buckets
        )
        classifier = LogisticRegression(
            family="binomial",
            regParam=1 / (_PRIOR_STDDEV**2 * train_count),
            standardization=False,
            tol=tolerance,
            maxIter=max_passes,
        )
        model = Pipeline(stages=[hasher, slicer, classifier]).fit(train_df)
        model_path = workspace.path(f"models/late_reports/{uuid.uuid4().hex}")
        model.save(model_path)
        iterations = model.stages[-1].summary.totalIterations
        metrics = {
            "model": model_path,
            "passes": iterations,
            "converged": iterations < max_passes,
        }
        # Reload the model: the fitted one's training summary references the SparkSession, which
        # cannot be serialized to tasks.
        scoring_df = PipelineModel.load(model_path).transform(scoring_df)
        probability = vector_to_array(col("probability"))[1]
    scores = scoring_df.select(
        "first_id", "is_late", probability.alias("late_probability")
    )
    return workspace.finish(
        "score_late_reports", scores, training_incidents=train_count, **metrics
    )


def _build_features() -> dict[str, Column]:
    """Return offence, premises, weapon, victim, location and hour features. None uses a date."""
    return {
        "offence": col("crm_cd"),
        "premises": col("premis_cd"),
        "weapon": col("weapon_used_cd"),
        "gender": col("vict_sex"),
        "descent": col("vict_descent"),
        "age_group": age_group(col("vict_age")),
        "area": col("area"),
        "district": col("rpt_dist_no"),
        "hour": hour_of_day(col("time_occ")),
    }
