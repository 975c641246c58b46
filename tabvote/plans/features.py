"""Queries for end-to-end feature pipelines and their cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote import presets
from tabvote.features.encode import (
    FeatureAssembler,
    one_hot_bit_string,
    compute_slot_statistics,
)
from tabvote.features.recipe import FeatureRecipe
from tabvote.features.summary import summarize_by_fold
from tabvote.jobs import features as feature_jobs
from tabvote.operators.folds import FOLD
from tabvote.operators.relational import union_with_source
from tabvote.passengers import KEY, LABEL, LABELLED_LAYOUT, UNLABELLED_LAYOUT
from tabvote.plans.names import ACCOMPANIED
from tabvote.session import new_work_dir
from tabvote.sources.tables import TRAIN, read_passengers, read_table, report_table


def stage_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the train and test sets as one column-pruned, rebalanced table and read it back."""
    tables = read_passengers(spark, data_dir)
    return feature_jobs.stage_datasets(tables, new_work_dir(spark, "staged"))


STAGE_PASSENGERS_SQL = """
SELECT 'train' AS dataset, * EXCLUDE (full_name, ticket, cabin) FROM passengers_train
UNION ALL BY NAME
SELECT 'test' AS dataset, * EXCLUDE (full_name, ticket, cabin) FROM passengers_test
"""


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test feature tables and read them back as one DataFrame."""
    tables = read_passengers(spark, data_dir)
    path = new_work_dir(spark, "features")
    feature_jobs.write_feature_tables(tables, path)
    feature_dfs = {
        name: feature_jobs.read_feature_table(spark, path, name) for name in tables
    }
    return union_with_source(feature_dfs, "dataset")


def missing_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the train and test sets, before and after feature extraction."""
    audit_df = feature_jobs.audit_nulls(read_passengers(spark, data_dir))
    return audit_df.select("dataset", "phase", "column_name", "n_rows", "n_null")


# Maps each derived or imputed column to a SQL expression that is null for the same rows.
_NULL_WHEN = {
    "accompanied": ACCOMPANIED,
    "title": "full_name",
    "embarked": 0,
    "fare": 0,
    "age": 0,
}
MISSING_BEFORE_AFTER_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{phase}' AS phase, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({null_exprs.get(name, name)}) AS n_null
    FROM passengers_{dataset}
    """
    for dataset, layout in (("train", LABELLED_LAYOUT), ("test", UNLABELLED_LAYOUT))
    for phase, names, null_exprs in (
        ("raw", layout.names, {}),
        ("extracted", feature_jobs.FEATURE_COLUMNS, _NULL_WHEN),
    )
    for name in names
    if name in null_exprs or name in layout.names
)


def _scoring_vectors(
    spark: SparkSession, data_dir: str, recipe: FeatureRecipe
) -> DataFrame:
    """Return the test set's feature vectors as numeric columns and a one-hot bit string."""
    tables = read_passengers(spark, data_dir)
    vectors_df = recipe.fit(tables["train"]).transform(tables["test"])
    numeric_cols = list(FeatureAssembler(recipe.vector).numbers(vectors_df))
    bit_strings = (
        one_hot_bit_string(vectors_df, column)
        for column in recipe.vector
        if column not in numeric_cols
    )
    return vectors_df.select(
        KEY, F.concat(*bit_strings).alias("indicators"), *numeric_cols
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set with the batch job's feature recipe."""
    return _scoring_vectors(spark, data_dir, presets.BATCH_FEATURES)


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set with the feature recipe shared by the study and the service."""
    vectors_df = _scoring_vectors(spark, data_dir, presets.STUDY_FEATURES)
    return vectors_df.select(KEY, "fare_z", "age_z", "indicators")


def describe_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each slot of the batch feature vector, with its train and test statistics."""
    tables = read_passengers(spark, data_dir)
    vectors_df = presets.BATCH_FEATURES.fit(tables["train"]).transform(
        union_with_source(tables, "dataset")
    )
    return compute_slot_statistics(vectors_df, ["dataset"])


def random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to three pseudorandom folds, deterministically by passenger ID."""
    train_df = read_table(spark, data_dir, TRAIN)
    return presets.BATCH_FOLDS.assign(train_df, KEY, LABEL).select(KEY, FOLD)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to five folds, stratified by label."""
    train_df = read_table(spark, data_dir, TRAIN)
    return presets.STUDY_FOLDS.assign(train_df, KEY, LABEL).select(KEY, LABEL, FOLD)


STRATIFIED_FOLDS_SQL = """
SELECT passenger_id, survived,
       (ntile(5) OVER (PARTITION BY survived ORDER BY passenger_id) - 1)::INT AS fold_no
FROM passengers_train
"""


def fold_fitted_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's preprocessing parameters, fitted with each stratified fold held out."""
    recipe = presets.STUDY_FEATURES
    folds = presets.STUDY_FOLDS
    train_df = folds.assign(read_table(spark, data_dir, TRAIN), KEY, LABEL)
    _, train_summaries = summarize_by_fold(
        recipe.inputs(train_df, [FOLD]), recipe.needs(), folds.n_folds
    )

    def build_fold_row(fold: int) -> tuple:
        mode_imputer, _, scaler, encoder, _ = recipe.learn(train_summaries[fold])
        return (
            fold,
            train_summaries[fold].n_rows,
            mode_imputer.values["embarked"],
            mode_imputer.values["fare"],
            scaler.means["fare"],
            scaler.stddevs["fare"],
            scaler.means["age"],
            scaler.stddevs["age"],
            len(scaler.means) + sum(map(len, encoder.categories.values())),
        )

    return report_table(
        spark,
        map(build_fold_row, train_summaries),
        "fold_no int, n_fit bigint, embarked_fill string, fare_fill double, fare_mean double, "
        "fare_stddev double, age_mean double, age_stddev double, n_slots int",
    )
