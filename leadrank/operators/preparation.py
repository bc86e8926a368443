"""Scalers and encoders that are fitted in one scan, saved as a table and applied to new data."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, when

from leadrank.functions.values import double_literal
from leadrank.operators.joins import map_categories
from leadrank.operators.tallies import (
    select_by_slot_sql,
    slot_name_sql,
    explode_slots_sql,
)
from leadrank.session import run_concurrently
from leadrank.sources import folders
from leadrank.sources.scratch import (
    fits_broadcast_sql,
    create_literal_table,
    materialize,
    materialize_with_metrics,
)

# ``support`` is the number of rows that a value was fitted on.
PARAMETER_SCHEMA = "feature string, item string, fitted double, support bigint"
_ALL_ROWS = "*"


@dataclass(frozen=True)
class Recipe:
    """The columns that each scaler and encoder applies to."""

    standardised: Sequence[str] = ()
    rescaled: Sequence[str] = ()
    target_encoded: Sequence[str] = ()
    frequency_encoded: Sequence[str] = ()

    @property
    def scaled(self) -> list[str]:
        return [*self.standardised, *self.rescaled]

    @property
    def encoded(self) -> list[str]:
        return [*self.target_encoded, *self.frequency_encoded]

    def only(self, columns: Collection[str]) -> Recipe:
        steps = asdict(self).values()
        return Recipe(
            *(tuple(name for name in step if name in columns) for step in steps)
        )


def one_hot(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Add a 0/1 column ``<column>_<level>`` per level, whether or not the level occurs."""
    return df.withColumns(
        {
            f"{column}_{level}": col(column).eqNullSafe(level).cast("long")
            for level in levels
        }
    )


@dataclass(frozen=True)
class Preparation:
    """A preprocessing recipe with its fitted ``parameters``.

    Standardising uses the mean and population standard deviation; rescaling is min-max scaling.
    Neither clips, and a zero divisor is replaced with 1. Target encoding maps a category to its
    mean response, frequency encoding to its share of all rows. Null and unseen values map to null.

    ``scalers`` is a driver-side copy of the scaled columns' parameters. ``small_lookups`` lists the
    encoded columns whose lookup tables were measured to be small enough to broadcast.
    """

    recipe: Recipe
    parameters: DataFrame
    scalers: dict[str, dict[str, float | None]]
    small_lookups: list[str]

    @classmethod
    def fit(cls, df: DataFrame, recipe: Recipe) -> Preparation:
        return cls._from_summary(_summarise(df, recipe), recipe)

    @classmethod
    def fit_counts(cls, counts_df: DataFrame, recipe: Recipe) -> Preparation:
        """Like :meth:`fit`, but from the output of :func:`value_counts`, which is read twice."""
        return cls._from_summary(_summarise_counts(counts_df, recipe), recipe)

    @classmethod
    def fit_out_of_fold(
        cls, df: DataFrame, recipe: Recipe, folds: Sequence[int]
    ) -> dict[int, Preparation]:
        """Fit one preparation per value of the ``fold`` column, using only the other folds.

        The input is scanned once; each fit merges the other folds' summaries.
        """
        fold_summaries_df = materialize(_summarise(df, recipe, ["fold"]))

        def fit_excluding(fold: int) -> Preparation:
            return cls._from_summary(
                _merge_summaries(fold_summaries_df.filter(f"fold <> {fold}")), recipe
            )

        return dict(zip(folds, run_concurrently(df.sparkSession, fit_excluding, folds)))

    @classmethod
    def _from_summary(cls, summary_df: DataFrame, recipe: Recipe) -> Preparation:
        row_sql = f"struct({', '.join(summary_df.columns)})"
        summary_df, metrics = materialize_with_metrics(
            summary_df,
            whole_columns=f"collect_list(if(item IS NULL, {row_sql}, NULL))",
            **{
                name: fits_broadcast_sql(f"feature = '{name}'", "item")
                for name in recipe.encoded
            },
        )
        column_stats = {row.feature: row for row in metrics["whole_columns"]}
        scalers = {
            name: _scaler_parameters(column_stats.get(name), name, recipe)
            for name in recipe.scaled
        }
        n_rows = column_stats[_ALL_ROWS].n_rows if column_stats else 0
        scaler_rows = [
            (name, *pair, n_rows) for name in scalers for pair in scalers[name].items()
        ]
        is_frequency_encoded = col("feature").isin(*recipe.frequency_encoded)
        fitted = when(is_frequency_encoded, expr(f"try_divide(n_rows, {n_rows})"))
        encoders_df = summary_df.filter("item IS NOT NULL").select(
            "feature", "item", fitted.otherwise(expr("try_divide(total, n)")), "n_rows"
        )
        parameters_df = create_literal_table(
            summary_df.sparkSession, scaler_rows, PARAMETER_SCHEMA
        ).union(encoders_df)
        return cls(
            recipe,
            parameters_df,
            scalers,
            [name for name in recipe.encoded if metrics[name]],
        )

    def only(self, columns: Collection[str]) -> Preparation:
        """Return a copy with the same parameters that transforms only the given columns."""
        return replace(self, recipe=self.recipe.only(columns))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the recipe's columns with their scaled or encoded values. Supports streaming."""
        dtypes = dict(df.dtypes)
        for name in self.recipe.encoded:
            lookup_df = self.parameters.filter(f"feature = '{name}'").selectExpr(
                f"try_cast(item AS {dtypes[name]})", "fitted", "support"
            )
            df = map_categories(df, name, lookup_df, small=name in self.small_lookups)
        return df.withColumns(
            {name: expr(self._scaled(name)) for name in self.recipe.scaled}
        )

    def save(self, folder: str) -> None:
        self.parameters.hint("rebalance").write.parquet(f"{folder}/parameters")
        metadata = {
            "recipe": asdict(self.recipe),
            "scalers": self.scalers,
            "small_lookups": self.small_lookups,
        }
        folders.write_json(
            self.parameters.sparkSession, f"{folder}/preparation.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preparation:
        metadata = folders.read_json(spark, f"{folder}/preparation.json")
        parameters_df = spark.read.schema(PARAMETER_SCHEMA).parquet(
            f"{folder}/parameters"
        )
        return cls(Recipe(**metadata.pop("recipe")), parameters_df, **metadata)

    def _scaled(self, name: str) -> str:
        scaler = self.scalers[name]
        if name in self.recipe.standardised:
            offset, scale = scaler["mean"], scaler["std"]
        else:
            offset = scaler["min"]
            scale = None if offset is None else scaler["max"] - offset
        return f"(double(`{name}`) - {double_literal(offset)}) / {double_literal(scale or 1)}"


def _summarise(
    df: DataFrame, recipe: Recipe, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute statistics of each scaled column and of the response per encoded category."""
    response_sql = "if(response IN (0, 1), response, NULL)"
    slots = [
        (_ALL_ROWS, "NULL", "NULL"),
        *((name, "NULL", f"`{name}`") for name in recipe.scaled),
        *((name, f"`{name}`", response_sql) for name in recipe.target_encoded),
        *((name, f"`{name}`", "NULL") for name in recipe.frequency_encoded),
    ]
    features, items, values = zip(*slots)
    return (
        df.selectExpr("*", explode_slots_sql(len(slots)))
        .selectExpr(
            *group_cols,
            "slot",
            f"{select_by_slot_sql(f'string({item})' for item in items)} AS item",
            f"{select_by_slot_sql(f'double({value})' for value in values)} AS value",
        )
        .groupBy(*group_cols, "slot", "item")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(value) AS n"),
            expr("sum(value) AS total"),
            expr("var_pop(value) AS variance"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .selectExpr(f"{slot_name_sql(features)} AS feature", "* EXCEPT (slot)")
    )


def value_counts(weighted_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Sum the ``weight`` of labelled rows by feature, item and response, which suffices to fit.

    Adding a row again with weight -1 retracts it exactly. Supports streaming.
    """
    features = [*recipe.scaled, *recipe.encoded]
    item_sql = select_by_slot_sql(["NULL", *(f"string(`{name}`)" for name in features)])
    values_df = weighted_df.selectExpr(
        "*", explode_slots_sql(1 + len(features))
    ).selectExpr(
        f"{slot_name_sql([_ALL_ROWS, *features])} AS feature",
        f"{item_sql} AS item",
        "response",
        "weight",
    )
    return values_df.groupBy("feature", "item", "response").agg(
        expr("sum(weight) AS weight")
    )


def _summarise_counts(counts_df: DataFrame, recipe: Recipe) -> DataFrame:
    is_scaled = col("feature").isin(*recipe.scaled)
    values_df = counts_df.filter("weight > 0").select(
        "feature",
        when(~is_scaled, col("item")).alias("item"),
        when(is_scaled, col("item").cast("double"))
        .otherwise(col("response"))
        .alias("value"),
        "weight",
    )
    count_sql = "sum(if(value IS NULL, 0, weight))"
    means_df = values_df.groupBy("feature").agg(
        expr(f"try_divide(sum(weight * value), {count_sql}) AS mean")
    )
    return (
        values_df.join(broadcast(means_df), "feature")
        .groupBy("feature", "item")
        .agg(
            expr("sum(weight) AS n_rows"),
            expr(f"{count_sql} AS n"),
            expr("sum(weight * value) AS total"),
            expr(
                f"try_divide(sum(weight * pow(value - mean, 2)), {count_sql}) AS variance"
            ),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
    )


def _merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge the summaries of a few disjoint sets of rows into the summary of their union."""
    sum_squares_sql = """aggregate(
        collect_list(struct(n, try_divide(total, n) AS mean, variance)) FILTER (WHERE n > 0), 0D,
        (so_far, one) -> so_far + one.n * (one.variance + pow(one.mean - sum(total) / sum(n), 2))
    )"""
    return summaries_df.groupBy("feature", "item").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n) AS n"),
        expr("sum(total) AS total"),
        expr(f"try_divide({sum_squares_sql}, sum(n)) AS variance"),
        expr("min(low) AS low"),
        expr("max(high) AS high"),
    )


def _scaler_parameters(
    stats: Row | None, name: str, recipe: Recipe
) -> dict[str, float | None]:
    """Return a scaler's parameters. They are exact for a constant column, so it scales to 0."""
    keys = ("mean", "std") if name in recipe.standardised else ("min", "max")
    if stats is None or stats.n == 0:
        return dict.fromkeys(keys)
    if name in recipe.rescaled:
        return {"min": stats.low, "max": stats.high}
    if stats.low == stats.high:
        return {"mean": stats.low, "std": 0.0}
    return {"mean": stats.total / stats.n, "std": math.sqrt(stats.variance)}
