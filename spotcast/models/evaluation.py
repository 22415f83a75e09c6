"""Model evaluation on held-out data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    var_pop,
    xxhash64,
)

from spotcast.functions.numbers import to_double_array
from spotcast.market import PRICE, SEED
from spotcast.models.boosting import BoostedModel
from spotcast.models.scaling import PriceModel
from spotcast.models.swaps import feature_swap_deltas
from spotcast.operators.series import add_row_numbers
from spotcast.sources.tables import create_local_dataframe
from spotcast.storage import materialize

_ROWS_PER_SHUFFLE_BLOCK = 100_000
_PAIRS_PER_TASK = 500_000


def mean_absolute_error(prediction: Column | str, actual: str = PRICE) -> Column:
    """Return the MAE aggregate expression used to compare all models."""
    prediction = col(prediction) if isinstance(prediction, str) else prediction
    return avg(F.abs(col(actual) - prediction))


def compute_residuals(model: PriceModel, df: DataFrame) -> DataFrame:
    """Return the price, ``pred_price`` and residual (actual minus predicted) per zone and hour."""
    residual = (col(PRICE) - col("pred_price")).alias("residual")
    return model.predict(df).select("zone", "ts", PRICE, "pred_price", residual)


def with_predictions(models: Mapping[str, PriceModel], df: DataFrame) -> DataFrame:
    """Add ``pred_<name>`` for each model."""
    for name, model in models.items():
        df = model.predict(df, f"pred_{name}")
    return df


def with_ensemble(predictions: DataFrame, members: Sequence[str]) -> DataFrame:
    """Add ``pred_ensemble``, the equally weighted mean of the members' predictions."""
    total = sum(col(f"pred_{name}") for name in members)
    return predictions.withColumn("pred_ensemble", total / len(members))


def leaderboard(
    predictions: DataFrame, model_names: Sequence[str], baseline: str
) -> DataFrame:
    """Return the MAE, improvement over ``baseline`` and rank of each model's ``pred_<name>``."""
    errors = {name: mean_absolute_error(f"pred_{name}") for name in model_names}
    entries = [
        struct(
            lit(name).alias("model"),
            F.count("*").alias("test_rows"),
            error.alias("test_mae"),
            (1 - try_divide(error, errors[baseline])).alias("improvement"),
            (1 + sum((other < error).cast("int") for other in errors.values())).alias(
                "position"
            ),
        )
        for name, error in errors.items()
    ]
    leaderboard_df = predictions.agg(array(*entries).alias("entries")).select(
        inline("entries")
    )
    return leaderboard_df.filter(col("test_rows") > 0)


def permutation_importance(
    model: PriceModel, df: DataFrame, repeats: int = 5, seed: int = SEED
) -> DataFrame:
    """Compute each feature's permutation importance over all rows, ranked by ``r2_drop``.

    Each repeat pairs every row with one donor row, and a row is rescored with one feature at a
    time taken from its donor. So rows are shuffled once per repeat, not once per feature.
    """
    features = list(model.scaling.features)
    values = to_double_array(model.scaling.imputed()).alias("own")
    error = (col(PRICE) - col("pred_price")).alias("error")
    row_id = monotonically_increasing_id().alias("row")
    scored_df = materialize(
        model.predict(df).select("zone", "ts", row_id, PRICE, error, values)
    )
    count, variance = scored_df.agg(F.count("*"), var_pop(PRICE)).first()

    # Pair only the row IDs, then join the features back in.
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(count * repeats // _PAIRS_PER_TASK, cores)
    lookup_df = (
        scored_df.drop("zone", "ts")
        .repartition(num_partitions, "row")
        .hint("shuffle_hash")
    )
    pairs_df = (
        with_permuted_column(
            scored_df.select("zone", "ts", "row"), count, "row", repeats, seed
        )
        .selectExpr("row AS receiver", "donated AS row")
        .repartition(num_partitions, "row")
        .join(lookup_df.select("row", "own"), "row")
        .selectExpr("receiver AS row", "own AS donated")
        .repartition(num_partitions, "row")
        .join(lookup_df, "row")
    )
    index = col("index")
    base_error = col("error")
    permuted_error = col("swapped_error")
    error_increases = (
        _permuted_errors(model, pairs_df)
        .groupBy(index)
        .agg(
            lit(features)[index].alias("feature"),
            avg(permuted_error * permuted_error - base_error * base_error).alias(
                "squared"
            ),
            avg(F.abs(permuted_error) - F.abs(base_error)).alias("absolute"),
        )
        .drop("index")
        .collect()
    )
    ranked = enumerate(
        sorted(error_increases, key=lambda row: (-row.squared, row.feature)), start=1
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                feature,
                count,
                repeats,
                mse_increase / variance if variance else None,
                mae_increase,
                rank,
            )
            for rank, (feature, mse_increase, mae_increase) in ranked
        ],
        "feature string, test_rows bigint, repeats int, r2_drop double, mae_increase double, "
        "position int",
    )


def _permuted_errors(model: PriceModel, pairs_df: DataFrame) -> DataFrame:
    """Return ``error`` and ``swapped_error`` (using the donor's value) per pair and feature."""
    if isinstance(model, BoostedModel) and model.binned:
        deltas_df = pairs_df.select(
            "error", feature_swap_deltas(model, "own", "donated").alias("changes")
        )
        exploded_df = deltas_df.select(
            "error", posexplode("changes").alias("index", "change")
        )
        return exploded_df.withColumn("swapped_error", col("error") - col("change"))
    features = enumerate(model.scaling.features)
    swap_exprs = [
        f"IF(index = {i}, swapped, own[{i}]) AS `{name}`" for i, name in features
    ]
    exploded_df = pairs_df.select(
        PRICE, "error", "own", posexplode("donated").alias("index", "swapped")
    )
    rescored_df = model.predict(
        exploded_df.selectExpr(PRICE, "error", "index", *swap_exprs)
    )
    return rescored_df.withColumn("swapped_error", col(PRICE) - col("pred_price"))


def with_permuted_column(
    df: DataFrame, count: int, column: str, repeats: int, seed: int
) -> DataFrame:
    """For each ``repeat``, add ``donated``: ``column`` under a uniform permutation of all rows.

    The ``count`` rows are numbered in two independent hash orders of their zone and timestamp, and
    joined on row number. No task sorts more than one hash bucket.
    """
    num_buckets = max(count // _ROWS_PER_SHUFFLE_BLOCK, 16)
    repeated_df = df.withColumn("repeat", explode(sequence(lit(1), lit(repeats))))

    def number_by_hash(side_df: DataFrame, salt: str) -> DataFrame:
        row_hash = xxhash64(lit(seed), lit(salt), "repeat", "zone", "ts")
        bucket = pmod(row_hash, lit(num_buckets))
        return add_row_numbers(
            side_df, ["repeat"], bucket, [row_hash, "zone", "ts"], "seat"
        )

    donors_df = number_by_hash(
        repeated_df.select("repeat", "zone", "ts", column), "donor"
    )
    permuted_df = donors_df.select("repeat", "seat", col(column).alias("donated"))
    return (
        number_by_hash(repeated_df, "receiver")
        .join(permuted_df, ["repeat", "seat"])
        .drop("seat")
    )
