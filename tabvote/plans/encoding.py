"""Queries that encode and scale individual columns, and combine these steps into pipelines."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from tabvote.features.encode import (
    FrequencyOneHotEncoder,
    SortedOneHotEncoder,
    Standardizer,
    one_hot_bit_string,
)
from tabvote.features.impute import MeanImputer, ModeImputer
from tabvote.features.index import FrequencyIndexer
from tabvote.features.recipe import ColumnRoute, build_column_pipeline
from tabvote.features.steps import FunctionStep, JointLearner, Learner, NullNonFinite
from tabvote.models.storage import load_model, save_model
from tabvote.operators.relational import union_with_source
from tabvote.passengers import KEY
from tabvote.plans.custom_steps import MaxValueScaler, with_relatives
from tabvote.plans.imputation import mode_sql
from tabvote.session import new_work_dir
from tabvote.sources.tables import TRAIN, read_passengers, read_table

_ONE_HOT_COLUMNS = ("pclass", "sex", "embarked")
_INDEXED_COLUMNS = ("sex", "embarked", "ticket")


def _levels_sql(table: str, column: str, by_frequency: bool) -> str:
    order_by = "n DESC, level::VARCHAR" if by_frequency else "level"
    return f"""(SELECT coalesce(list(level ORDER BY {order_by}), []) FROM (
        SELECT {column} AS level, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL
    )) AS {column}_levels"""


def _one_hot_sql(column: str) -> str:
    indicator = f"({column} IS NOT DISTINCT FROM level)::INT"
    return f"array_to_string([{indicator} FOR level IN {column}_levels], '')"


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index sex, port and ticket in the training and test sets by training frequency rank."""
    tables = read_passengers(spark, data_dir)
    indexed_df = (
        FrequencyIndexer(_INDEXED_COLUMNS)
        .fit(tables["train"])
        .transform(union_with_source(tables, "dataset"))
    )
    return indexed_df.select(
        "dataset", KEY, *(f"{column}_index" for column in _INDEXED_COLUMNS)
    )


def _index_sql(column: str) -> str:
    return f"""coalesce(
        (SELECT number FROM (
            SELECT {column} AS level,
                   row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS number
            FROM passengers_train WHERE {column} IS NOT NULL GROUP BY {column}
        ) WHERE level = everyone.{column}),
        (SELECT count(DISTINCT {column}) FROM passengers_train)
    ) AS {column}_index"""


STRING_INDEX_SQL = f"""
SELECT dataset, passenger_id, {", ".join(map(_index_sql, _INDEXED_COLUMNS))}
FROM (
    SELECT 'train' AS dataset, * FROM passengers_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM passengers_test
) AS everyone
"""


def _encode_scoring_table(
    spark: SparkSession, data_dir: str, encoder: Learner
) -> DataFrame:
    tables = read_passengers(spark, data_dir)
    encoded_df = encoder.fit(tables["train"]).transform(tables["test"])
    bit_strings = (
        one_hot_bit_string(encoded_df, f"{name}_slot").alias(f"{name}_slots")
        for name in _ONE_HOT_COLUMNS
    )
    return encoded_df.select(KEY, *bit_strings)


def one_hot_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode class, sex and port in frequency order, with a slot for unknown values."""
    return _encode_scoring_table(
        spark, data_dir, FrequencyOneHotEncoder(_ONE_HOT_COLUMNS)
    )


def _one_hot_with_unknown_sql(column: str) -> str:
    known_bits = _one_hot_sql(column)
    return (
        f"{known_bits} || if(contains({known_bits}, '1'), '0', '1') AS {column}_slots"
    )


ONE_HOT_KEEP_SQL = f"""
SELECT passenger_id, {", ".join(map(_one_hot_with_unknown_sql, _ONE_HOT_COLUMNS))}
FROM (SELECT *, {", ".join(_levels_sql(TRAIN, c, True) for c in _ONE_HOT_COLUMNS)} FROM passengers_test)
"""


def one_hot_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode class, sex and port in sorted order, with all zeros for unknown values."""
    return _encode_scoring_table(spark, data_dir, SortedOneHotEncoder(_ONE_HOT_COLUMNS))


ONE_HOT_IGNORE_SQL = f"""
SELECT passenger_id, {", ".join(f"{_one_hot_sql(c)} AS {c}_slots" for c in _ONE_HOT_COLUMNS)}
FROM (SELECT *, {", ".join(_levels_sql(TRAIN, c, False) for c in _ONE_HOT_COLUMNS)} FROM passengers_test)
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert test set ages and fares to z-scores using sample and population standard deviations."""
    tables = read_passengers(spark, data_dir)
    scalers = JointLearner(
        [
            Standardizer([column], ddof, suffix)
            for column in ("age", "fare")
            for ddof, suffix in ((1, "_sample"), (0, "_population"))
        ]
    )
    return (
        scalers.fit(tables["train"])
        .transform(tables["test"])
        .select(KEY, *scalers.new_columns)
    )


def _z_score_sql(table: str, column: str, stddev_func: str) -> str:
    z_score = f"""({column} - (SELECT avg({column}) FROM {table}))
        / (SELECT nullif({stddev_func}({column}), 0) FROM {table})"""
    return f"CASE WHEN abs({z_score}) > 1e-9 THEN {z_score} WHEN {column} IS NOT NULL THEN 0 END"


STANDARDIZE_SQL = f"""
SELECT passenger_id,
       {_z_score_sql(TRAIN, "age", "stddev_samp")} AS age_sample,
       {_z_score_sql(TRAIN, "age", "stddev_pop")} AS age_population,
       {_z_score_sql(TRAIN, "fare", "stddev_samp")} AS fare_sample,
       {_z_score_sql(TRAIN, "fare", "stddev_pop")} AS fare_population
FROM passengers_test
"""


def route_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-column steps to orders: scale price, impute status and one-hot encode priority."""
    orders_df = read_table(spark, data_dir, "orders")
    pipeline = build_column_pipeline(
        [
            ColumnRoute(["o_totalprice"], [NullNonFinite, MeanImputer, Standardizer]),
            ColumnRoute(["o_orderstatus"], [ModeImputer]),
            ColumnRoute(["o_orderpriority"], [SortedOneHotEncoder]),
        ],
        passthrough=["o_orderkey", "o_custkey"],
    )
    rename_map = {"o_totalprice_z": "price_z", "o_orderpriority_slot": "priority_slots"}
    transformed_df = (
        pipeline.fit(orders_df).transform(orders_df).withColumnsRenamed(rename_map)
    )
    return transformed_df.withColumn(
        "priority_slots", one_hot_bit_string(transformed_df, "priority_slots")
    )


ROUTE_COLUMNS_SQL = f"""
WITH finite AS (
    SELECT *, CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS known FROM orders
), filled AS (
    SELECT *, coalesce(known, avg(known) OVER ()) AS price,
           {_levels_sql("orders", "o_orderpriority", False)}
    FROM finite
)
SELECT o_orderkey, o_custkey, {_z_score_sql("filled", "price", "stddev_pop")} AS price_z,
       coalesce(o_orderstatus, {mode_sql("orders", "o_orderstatus")}) AS o_orderstatus,
       {_one_hot_sql("o_orderpriority")} AS priority_slots
FROM filled
"""


def compose_custom_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload and apply a nested pipeline of custom and built-in steps."""
    tables = read_passengers(spark, data_dir)
    relatives_pipeline = Pipeline(
        stages=[FunctionStep.of(with_relatives), MeanImputer(["relatives"])]
    )
    pipeline = Pipeline(
        stages=[relatives_pipeline, MaxValueScaler("relatives", "relatives_scaled")]
    )
    path = new_work_dir(spark, "chain")
    save_model(spark, pipeline.fit(tables["train"]), path)
    scaled_df = load_model(spark, path).transform(tables["test"])
    return scaled_df.select(KEY, "relatives", "relatives_scaled")


COMPOSE_CUSTOM_STEPS_SQL = """
WITH known AS (
    SELECT sibsp::DOUBLE + parch AS n FROM passengers_train
), filled AS (
    SELECT passenger_id, coalesce(sibsp::DOUBLE + parch, (SELECT avg(n) FROM known)) AS relatives
    FROM passengers_test
)
SELECT *, coalesce(relatives / (SELECT nullif(max(n), 0) FROM known), 0) AS relatives_scaled
FROM filled
"""
