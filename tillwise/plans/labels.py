"""Label-file jobs: pair a truth file with a prediction file and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import evaluation
from tillwise.sources.files import load_labels
from tillwise.sources.tables import label_lines


def load_label_files(spark: SparkSession, truth_path: str, predictions_path: str) -> DataFrame:
    """The lines of both label files, each with its position."""
    return load_labels(spark, truth_path, "truth").unionByName(load_labels(spark, predictions_path, "predictions"))


def align_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truth and prediction labels paired by line number."""
    return evaluation.align_labels(label_lines(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-by-two confusion counts, zeros included; an unknown label fails the job."""
    return evaluation.confusion_matrix(align_labels(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1, support and accuracy per class."""
    return evaluation.classification_report(align_labels(spark, tables_dir))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and F1 for the positive class."""
    return evaluation.binary_metrics(align_labels(spark, tables_dir))
