"""Splitting, sampling and class weighting queries for labelled customers."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import splitting
from holdfast.operators.cleaning import deduplicate, labelled
from holdfast.presets import SHOP
from holdfast.presets.tables import ROLES
from holdfast.queries import table
from holdfast.runtime import checkpoint, scratch_folder


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(
        table(spark, data_dir, "shoppers").select(*ROLES.columns), ROLES.label
    )


def stratified_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 20% of each class to the test set and 20% of the remainder to the validation set."""
    fractions = {"test": SHOP.test_share, "validation": SHOP.validation_share}
    return splitting.split_rows(_read_labels(spark, data_dir), ROLES, fractions)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to stratified folds: five for tuning and ten for calibration."""
    fold_counts = {
        "tuning_fold": SHOP.fold_count,
        "calibration_fold": SHOP.calibration_folds,
    }
    return splitting.assign_folds(_read_labels(spark, data_dir), ROLES, fold_counts)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of 1,000 customers."""
    return splitting.sample_rows(
        deduplicate(table(spark, data_dir, "shoppers")), ROLES.id, 1000
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a balanced class weight to each labelled customer."""
    return splitting.with_class_weights(
        checkpoint(_read_labels(spark, data_dir)), ROLES.label
    )
