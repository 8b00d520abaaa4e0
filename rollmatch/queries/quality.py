"""Queries that evaluate the saved model on labelled pairs and measure the impact of changing it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollmatch.enrolment import compared_field
from rollmatch.model import BIAS
from rollmatch.operators import evaluation
from rollmatch.operators.clustering import Resolution
from rollmatch.operators.labels import PAIR_COLUMNS, get_decided_pairs
from rollmatch.sources.dataset import Dataset

THRESHOLD_PERCENTS = range(5, 100, 5)
FATHER_WEIGHT_CHANGES = {"d_p_name": -4.0, "miss_p_name": -0.5, BIAS: 0.5}


def _evaluate_labelled_pairs(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return evaluation.predict_pairs(
        get_decided_pairs(dataset.labels()),
        dataset.register(),
        dataset.model(),
        extra_columns,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at thresholds from 5% to 95%, and flag the best F1 score."""
    return evaluation.threshold_sweep(
        _evaluate_labelled_pairs(spark, data_dir), THRESHOLD_PERCENTS
    )


def model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misclassified labelled pairs, attributing each error to blocking or scoring."""
    errors = evaluation.find_misclassified_pairs(
        _evaluate_labelled_pairs(spark, data_dir, ["nome"])
    )
    return errors.select(*PAIR_COLUMNS, "cause", "p", "left_nome", "right_nome")


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall after blocking, scoring, connected components and clustering."""
    dataset = Dataset(spark, data_dir)
    resolution = Resolution(dataset.register(), dataset.model())
    return evaluation.evaluate_stages(get_decided_pairs(dataset.labels()), resolution)


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links gained and lost by adding the father's name as a comparison field."""
    dataset = Dataset(spark, data_dir)
    saved_model = dataset.model()
    extended_model = saved_model.with_field(
        compared_field("p_name"), FATHER_WEIGHT_CHANGES
    )
    return evaluation.find_changed_links(
        dataset.register(), saved_model, extended_model
    )
