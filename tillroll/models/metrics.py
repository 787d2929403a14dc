"""Exact rank-based evaluation metrics: ROC AUC and Spearman correlation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, covar_pop, lit, stddev_pop

from tillroll.functions.aggregates import sum_columns
from tillroll.functions.money import safe_divide
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import with_running_aggregates


def areas_under_roc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> list[float | None]:
    """Compute the ROC AUC of each score column, giving ties half credit."""
    counts = (
        _unpivot_columns(df, score_cols, label_col)
        .groupBy("name", "value")
        .agg(
            count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
        )
    )
    negatives_below = col("misses_so_far") - col("misses") / 2
    aucs = (
        with_running_aggregates(counts, ["name"], ["value"], sums=["misses"])
        .groupBy("name")
        .agg(
            F.sum(col("hits") * negatives_below).alias("wins"),
            *sum_columns("hits", "misses")
        )
        .select(
            "name", safe_divide(safe_divide(col("wins"), col("hits")), col("misses"))
        )
    )
    auc_by_col = dict(aucs.collect())
    return [auc_by_col.get(score_col) for score_col in score_cols]


def rank_correlations(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> list[float | None]:
    """Compute each score's Spearman correlation with the label, using average ranks for ties."""
    columns = [label_col, *score_cols]
    counts = (
        _unpivot_columns(df, columns)
        .groupBy("name", "value")
        .agg(count("*").alias("n"))
    )
    mean_ranks = with_running_aggregates(
        counts, ["name"], ["value"], sums=["n"]
    ).selectExpr("name", "value", "n_so_far - (n - 1) / 2 as rank")
    rank_lookup = Lookup(mean_ranks, ["name", "value"])
    ranked = df.select(*columns)
    for name in columns:
        keyed = ranked.withColumns(
            {"name": lit(name), "value": col(name).cast("double")}
        )
        ranked = rank_lookup.join(keyed.drop(name), rank=name).drop("name", "value")
    correlations = (
        safe_divide(
            covar_pop(label_col, score_col),
            stddev_pop(label_col) * stddev_pop(score_col),
        )
        for score_col in score_cols
    )
    return list(ranked.agg(*correlations).first())


def _unpivot_columns(
    df: DataFrame, value_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    cast_df = df.withColumns({name: col(name).cast("double") for name in value_cols})
    return cast_df.unpivot(list(id_cols), list(value_cols), "name", "value")
