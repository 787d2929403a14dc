"""Evaluate models on held-out data using metrics computed independently in pandas."""

import json
from datetime import date
from itertools import islice, product

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, rows, run_reference_sql
from tests.support.tables import (
    make_cleaned_lines,
    make_line,
    generate_edge_case_rows,
    write_tables,
)
from tillroll.analytics.customers import compute_rfm_metrics
from tillroll.models import (
    anomalies,
    categories,
    customer_outlook,
    demand,
    recommendations,
)
from tillroll.models.linear import LinearModel
from tillroll.models.segments import Segmentation
from tillroll.plans import predictions
from tillroll.plans.inputs import read_history
from tillroll.plans.predictions import LAST_QUARTER, PEAK_SEASON

CUTOFF = pd.Timestamp(LAST_QUARTER)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def dated(data_dir):
    columns, lines = run_reference_sql("clean_lines", data_dir)
    pdf = pd.DataFrame(lines, columns=[name for name, _ in columns]).dropna(
        subset="invoice_ts"
    )
    return pdf.assign(day=pdf.invoice_ts.dt.normalize())


@pytest.fixture(scope="module")
def purchases(dated):
    return dated[(dated.quantity > 0) & dated.customer_id.notna()]


def auc(labels, scores):
    ranks, n_pos = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / n_pos / (len(labels) - n_pos)
    )


def quality(output_dir):
    [report_path] = output_dir.glob("*/quality.json")
    return json.loads(report_path.read_text())


def test_segments_are_compact_and_reproducible(spark, data_dir, tmp_path, configure):
    result = predictions.customer_segments(spark, data_dir, str(tmp_path)).toPandas()
    log_features = np.log1p(
        result[["recency_days", "frequency", "spend"]].clip(lower=0)
    )
    points = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).to_numpy()
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert distances[result.index, result.segment].sum() <= (points**2).sum() / 2

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    customers = compute_rfm_metrics(read_history(spark, data_dir))
    saved_model = Segmentation.load(spark, str(tmp_path / "customer_segments"))
    for model in (saved_model, Segmentation.fit(customers)):
        assignments = model.assign(customers).select("customer_id", "segment")
        assert_same_rows(assignments, zip(result.customer_id, result.segment))


@pytest.mark.parametrize(
    "prices", [[1], [1, 1, 2], [1, 1.01, 1.02, 1.03, 1.04, 9000, 9000]]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, prices):
    lines = [
        make_line(customer_id=index, unit_price=price)
        for index, price in enumerate(prices)
    ]
    result = predictions.customer_segments(
        spark, write_tables(tmp_path, lines=lines)
    ).toPandas()
    assert result.segment.nunique() == min(5, len(set(prices)))
    assert result.groupby("spend").segment.nunique().max() == 1


def test_churn_prediction(spark, data_dir, purchases, tmp_path):
    result = predictions.churn_prediction(spark, data_dir, str(tmp_path)).toPandas()
    last_purchase_day = (
        purchases[purchases.day < CUTOFF].groupby("customer_id").day.max()
    )
    retained_customers = set(
        purchases[purchases.day.between(CUTOFF, "2023-12-31")].customer_id
    )
    assert sorted(zip(result.customer_id, result.recency_days, result.churned)) == [
        (customer, (CUTOFF - day).days, customer not in retained_customers)
        for customer, day in last_purchase_day.items()
    ]
    metrics = {
        "customers": len(result),
        "auc": auc(result.churned, result.churn_probability),
        "baseline_auc": auc(result.churned, result.recency_days),
        "squared_error": ((result.churn_probability - result.churned) ** 2).mean(),
        "baseline_squared_error": result.churned.var(ddof=0),
    }
    assert quality(tmp_path) == pytest.approx(metrics)
    assert metrics["auc"] >= metrics["baseline_auc"] - 0.03
    assert metrics["squared_error"] < metrics["baseline_squared_error"]

    _, snapshot = customer_outlook.build_snapshots(
        read_history(spark, data_dir), LAST_QUARTER
    )
    saved_model = LinearModel.load(spark, str(tmp_path / "churn_prediction"))
    assert_same_rows(
        customer_outlook.score_churn(snapshot, saved_model),
        result.itertuples(index=False),
    )


def test_spend_forecast(spark, data_dir, purchases, tmp_path):
    result = predictions.customer_spend_forecast(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    result = result.set_index("customer_id").sort_index()
    past_spend = purchases[purchases.day < CUTOFF].groupby("customer_id").amount.sum()
    holdout_amounts = (
        purchases[purchases.day.between(CUTOFF, "2023-12-31")]
        .groupby("customer_id")
        .amount
    )
    np.testing.assert_allclose(result.past_spend, past_spend)
    np.testing.assert_allclose(
        result.actual_spend,
        holdout_amounts.sum().reindex(past_spend.index, fill_value=0),
    )

    spearman = result.rank().corr().actual_spend
    assert spearman.predicted_spend > spearman.past_spend
    assert quality(tmp_path)["spearman"] == pytest.approx(spearman.predicted_spend)
    assert 0.5 < result.predicted_spend.sum() / result.actual_spend.sum() < 2
    saved_model = customer_outlook.SpendModel.load(
        spark, str(tmp_path / "customer_spend_forecast")
    )
    assert saved_model.purchase_days.family == "poisson"


def test_recommendations(spark, data_dir, purchases, tmp_path):
    result = predictions.product_recommendations(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    interactions = purchases.dropna(subset="stock_code")
    training = interactions[interactions.day < CUTOFF]
    seen_items = training.groupby("customer_id").stock_code.agg(set)
    holdout_items = (
        interactions[interactions.day >= CUTOFF]
        .groupby("customer_id")
        .stock_code.agg(set)
    )
    buyer_counts = training.groupby("stock_code").customer_id.nunique()
    popular_items = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )

    assert set(result.customer_id) == set(seen_items.index)
    hits = baseline_hits = 0
    for customer, recs in result.sort_values("rank").groupby("customer_id"):
        unseen_items = [
            code for code in popular_items if code not in seen_items[customer]
        ]
        assert (
            list(recs["rank"]) == list(range(1, 11))
            and recs.score.is_monotonic_decreasing
        )
        assert len(set(recs.stock_code) & set(unseen_items)) == 10
        hits += len(set(recs.stock_code) & holdout_items.get(customer, set()))
        baseline_hits += len(
            set(unseen_items[:10]) & holdout_items.get(customer, set())
        )
    assert quality(tmp_path) == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits > baseline_hits


def test_saved_recommender_handles_few_candidates(spark, tmp_path):
    lines = [make_line(stock_code=code) for code in "ABC"] + [
        make_line(customer_id=8, stock_code="B")
    ]
    orders = recommendations.build_order_items(
        make_cleaned_lines(spark, *lines), LAST_QUARTER
    )
    recommendations.Recommender.fit(orders, str(tmp_path))
    model = recommendations.Recommender.load(spark, str(tmp_path))
    recs = model.recommend(recommendations.compute_interests(orders)).drop("score")
    assert_same_rows(recs, [(8, 1, "A"), (8, 2, "C")])


def test_demand_forecast(spark, data_dir, dated, tmp_path):
    result = predictions.product_demand_forecast(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    sales = dated[dated.quantity > 0]
    week_offsets = (sales.day - pd.Timestamp(PEAK_SEASON)).dt.days // 7
    units = sales.groupby(["stock_code", week_offsets]).quantity.sum().to_dict()
    codes = {code for code, week in units if week < 0}
    forecast_weeks = result.week_start.map(
        lambda week_start: (week_start - PEAK_SEASON).days / 7
    )
    assert sorted(zip(result.stock_code, forecast_weeks, result.actual_units)) == [
        (code, week, units.get((code, week), 0))
        for code in sorted(codes)
        for week in range(4)
    ]
    naive_forecast = result.stock_code.map(lambda code: units.get((code, -1), 0))
    error = (result.forecast_units - result.actual_units).abs().sum()
    naive_error = (naive_forecast - result.actual_units).abs().sum()
    assert error < naive_error == quality(tmp_path)["baseline_absolute_error"]
    assert result.forecast_units.min() >= 0
    assert 0.5 < result.forecast_units.sum() / result.actual_units.sum() < 2


def test_demand_forecast_requires_monday_start(spark):
    with pytest.raises(ValueError, match="Monday"):
        demand.forecast(make_cleaned_lines(spark, make_line()), date(2023, 11, 7))


def test_return_risk(spark, data_dir, dated, tmp_path):
    result = predictions.return_risk_scores(spark, data_dir, str(tmp_path)).toPandas()
    valid_lines = dated.dropna(subset=["customer_id", "stock_code"])
    keys = ["customer_id", "stock_code", "day"]
    returns = set(valid_lines[valid_lines.is_return][keys].itertuples(index=False))
    holdout = valid_lines[
        (valid_lines.quantity > 0) & valid_lines.day.between(CUTOFF, "2023-11-30")
    ]
    return_window = [pd.Timedelta(days=days) for days in range(31)]
    assert sorted(result.iloc[:, :4].itertuples(index=False)) == sorted(
        (
            customer,
            code,
            day.date(),
            any((customer, code, day + d) in returns for d in return_window),
        )
        for customer, code, day in set(holdout[keys].itertuples(index=False))
    )
    return_rates = (
        valid_lines[valid_lines.day < CUTOFF].groupby("stock_code").is_return.mean()
    )
    baseline_auc = auc(result.returned, result.stock_code.map(return_rates).fillna(0))
    assert quality(tmp_path)["baseline_auc"] == pytest.approx(baseline_auc)
    assert auc(result.returned, result.return_probability) > baseline_auc
    assert 0.5 < result.return_probability.mean() / result.returned.mean() < 2


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (predictions.churn_prediction, "churned"),
        (predictions.customer_spend_forecast, "actual_spend"),
        (predictions.product_demand_forecast, "actual_units"),
        (predictions.product_recommendations, "none"),
        (predictions.return_risk_scores, "returned"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, odd_tables, tmp_path, job, outcome
):
    future_lines = [
        make_line(
            customer_id=n % 16,
            stock_code=f"P{n % 17}",
            quantity=(900, -1)[n % 2],
            invoice_date="2023-12-01 10:00:00",
            invoice_no=n % 9,
        )
        for n in range(300)
    ]
    extended_dir = write_tables(
        tmp_path, lines=generate_edge_case_rows()["lines"] + future_lines
    )
    expected = rows(job(spark, odd_tables).drop(outcome))
    assert expected
    assert_same_rows(job(spark, extended_dir).drop(outcome), expected)


def test_anomaly_scores_are_null_when_units_and_line_count_are_collinear(spark):
    lines = [
        make_line(invoice_no=n, unit_price=n * n + 1)
        for n in range(1, 9)
        for _ in range(n)
    ]
    scores = anomalies.score_invoices(make_cleaned_lines(spark, *lines))
    assert rows(scores.select("score")) == [(None,)] * 8


def test_product_with_only_rare_word_is_categorised_by_co_purchases(spark):
    noun_groups = [("MUG", "TEAPOT", "PLATE"), ("TROWEL", "TWINE", "SPADE")]
    baskets = [
        [f"{noun} {size}" for noun in nouns for size in "SML"] for nouns in noun_groups
    ]
    baskets[1].append("DIBBER")
    lines = [
        make_line(invoice_no=f"{basket_id}-{order}", stock_code=name, description=name)
        for basket_id, names in enumerate(baskets)
        for order in range(5)
        for name in names
    ]
    products = categories.categorise(make_cleaned_lines(spark, *lines), 2)
    category_by_code = dict(rows(products.select("stock_code", "category")))
    assert (
        category_by_code["DIBBER"]
        == category_by_code["SPADE S"]
        != category_by_code["MUG S"]
    )


def test_rare_word_products_get_own_category_in_large_vocabulary(spark):
    words = iter(map("".join, product("ABCDEFGHIJKL", repeat=3)))
    name_groups = [[" ".join(islice(words, 30)) for _ in range(9)] for _ in range(4)]
    baskets = [
        [f"{name} {size}" for name in names for size in "SL"] for names in name_groups
    ]
    baskets.append(["OBOE", "REED", "TUBA", "MUTE", "VIOLA", "ROSIN"])
    lines = [
        make_line(invoice_no=f"{basket_id}-{order}", stock_code=name, description=name)
        for basket_id, basket in enumerate(baskets)
        for order in range(5)
        for name in basket
    ]
    products = categories.categorise(make_cleaned_lines(spark, *lines), 5)
    category_by_code = dict(rows(products.select("stock_code", "category")))
    basket_categories = [
        {category_by_code[name] for name in basket} for basket in baskets
    ]
    assert sorted(map(list, basket_categories)) == [[0], [1], [2], [3], [4]]


def test_categories_group_by_product_type_not_colour(spark, tmp_path):
    noun_groups = [
        ("MUG", "TEAPOT", "PLATE"),
        ("TROWEL", "TWINE", "SPADE"),
        ("KITE", "PUZZLE", "BALL"),
    ]
    colours = ("RED", "BLUE", "GREEN")
    lines = [make_line(stock_code=None), make_line(stock_code="?", description=None)]
    for group_id, nouns in enumerate(noun_groups):
        names = [f"{colour} {noun}" for colour in colours for noun in nouns]
        for invoice_no in range(5 * group_id, 5 * group_id + 5):
            lines += [
                make_line(invoice_no=invoice_no, stock_code=name, description=name)
                for name in names
            ]
    data_dir = write_tables(tmp_path, lines=lines)

    report = predictions.product_categories(
        spark, data_dir, data_dir, count=3
    ).collect()

    counts_by_label = {frozenset(row.label.split(", ")): row.products for row in report}
    assert counts_by_label == {frozenset(nouns): 9 for nouns in noun_groups} | {
        frozenset(["uncategorised"]): 1
    }
    assert sum(row.revenue for row in report) == 2.5 * len(lines)
    assert spark.read.parquet(f"{data_dir}/product_categories").count() == 29
