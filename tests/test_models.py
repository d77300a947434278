"""Test that each model beats a baseline on held-out data, scores the expected rows, and has no data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from tallymart.models import queries
from tallymart.models.demand import forecast_demand
from tallymart.models.recommendations import mine_association_rules
from tallymart.sql_definitions import get_sql, inline_dependencies
from tests.ahead import running_ahead
from tests.compare import rows_of, run_sql
from tests.exports import (
    item,
    order,
    payment,
    product,
    make_shop_export,
    generate_dirty_tables,
    write_export,
)

# For each model: the reference query for its non-prediction columns, and a predicate every prediction must satisfy.
OUTPUTS = {
    "late_delivery_model": (
        "scored_deliveries",
        lambda row: 0 <= row["late_probability"] <= 1,
    ),
    "freight_estimate_model": (
        "scored_items",
        lambda row: 0 <= row["estimated_freight"] < 1e6,
    ),
    "product_category_model": (
        "scored_products",
        lambda row: row["predicted_category"],
    ),
    "customer_inactivity_model": (
        "scored_customers",
        lambda row: 0 <= row["inactive_probability"] <= 1,
    ),
    "customer_clusters": (
        "clustered_customers",
        lambda row: row["segment"] in range(5),
    ),
    "product_recommendations": (
        "recommendation_slots",
        lambda row: row["product_id"] is not None,
    ),
    "category_demand_forecast": (
        "forecast_weeks",
        lambda row: row["forecast_units"] >= 0,
    ),
    "payment_anomaly_scores": (
        "raw_payment_counts",
        lambda row: row["anomaly_score"] >= 0
        and (row["main_reason"] is None) == (row["anomaly_score"] == 0),
    ),
}


def run_reference_sql(sql, data_dir):
    return rows_of(run_sql(inline_dependencies(sql), data_dir))


def predict(spark, model_name, data_dir):
    """Run the model, check that it scores exactly the expected rows, and return a pandas DataFrame."""
    sql_name, is_valid = OUTPUTS[model_name]
    result = getattr(queries, model_name)(spark, data_dir).toArrow()
    expected = run_sql(get_sql(sql_name), data_dir)
    assert rows_of(result.select(expected.column_names)) == rows_of(expected)
    assert all(map(is_valid, result.to_pylist()))
    return result.to_pandas()


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def check_late_deliveries(result, data_dir):
    labelled = result.dropna()
    assert area_under_roc(labelled.is_late, labelled.late_probability) >= 0.70


def check_freight(result, data_dir):
    training_sql = (
        "FROM clean_order_items WHERE (shipping_limit_date >= '2025-07-01') IS NOT TRUE"
    )
    ((median,),) = run_reference_sql(
        f"SELECT median(freight_value) {training_sql}", data_dir
    )
    mae = (result.estimated_freight - result.freight_value).abs().mean()
    assert mae <= 0.75 * (result.freight_value - median).abs().mean()


def check_categories(result, data_dir):
    held_out = result.dropna()
    assert (held_out.predicted_category == held_out.known_category).mean() >= 0.5


def check_inactivity(result, data_dir):
    assert area_under_roc(result.went_inactive, result.inactive_probability) >= 0.80


def check_clusters(result, data_dir):
    features = result[["recency_z", "frequency_z", "value_z"]]
    assert np.allclose(features.mean(), 0) and np.allclose(features.std(ddof=0), 1)
    centroids = features.groupby(result.segment).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert distances[result.index, result.segment].sum() <= 0.4 * features.size


def check_recommendations(result, data_dir):
    train = defaultdict(set)
    held_out = defaultdict(set)
    for buyer, product_id, is_train in run_reference_sql(
        "FROM customer_purchases", data_dir
    ):
        (train if is_train else held_out)[buyer].add(product_id)
    buyer_counts = Counter(
        product_id for product_ids in train.values() for product_id in product_ids
    )
    popular = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    hits = baseline_hits = 0
    for buyer, recommended in result.groupby("customer_id").product_id.agg(set).items():
        assert (
            len(recommended) == 10
            and recommended <= buyer_counts.keys()
            and not recommended & train[buyer]
        )
        hits += bool(recommended & held_out[buyer])
        baseline_hits += bool(
            held_out[buyer].intersection(
                islice((p for p in popular if p not in train[buyer]), 10)
            )
        )
    assert hits > baseline_hits


def check_forecast(result, data_dir):
    weekly_units = run_reference_sql("FROM weekly_category_units", data_dir)
    last_week_units = {
        category: units
        for category, week, units in weekly_units
        if week == date(2025, 7, 28)
    }
    baseline = result.category.map(last_week_units).fillna(0)
    assert (result.forecast_units - result.actual_units).abs().sum() < (
        baseline - result.actual_units
    ).abs().sum()


ACCURACY_CHECKS = {
    "late_delivery_model": check_late_deliveries,
    "freight_estimate_model": check_freight,
    "product_category_model": check_categories,
    "customer_inactivity_model": check_inactivity,
    "customer_clusters": check_clusters,
    "product_recommendations": check_recommendations,
    "category_demand_forecast": check_forecast,
}


@pytest.fixture(scope="module")
def evaluations(request, spark, small_dir, large_dir, tangled_dir, empty_dir):
    def evaluate(name, data):
        data_dir = {
            "small": small_dir,
            "large": large_dir,
            "tangled": tangled_dir,
            "empty": empty_dir,
        }[data]
        result = predict(spark, name, data_dir)
        if name in ACCURACY_CHECKS and data in ("small", "large"):
            ACCURACY_CHECKS[name](result, data_dir)

    with running_ahead(request, evaluate) as futures:
        yield futures


@pytest.mark.parametrize(
    ("name", "cutoff", "columns"),
    [
        (
            "customer_inactivity_model",
            "2025-07-03",
            ["customer_id", "inactive_probability"],
        ),
        (
            "product_recommendations",
            "2025-07-01",
            ["customer_id", "position", "product_id"],
        ),
        (
            "category_demand_forecast",
            "2025-08-04",
            ["category", "week_start", "forecast_units"],
        ),
    ],
)
def test_purchases_after_cutoff_do_not_affect_predictions(
    spark, tangled_dir, tmp_path, name, cutoff, columns
):
    tables = generate_dirty_tables(seed=1)
    tables["raw_orders"] += [
        order(f"later{n}", f"c{n}", bought=f"{cutoff} 00:00:00") for n in range(20)
    ]
    tables["raw_order_items"] += [item(f"later{n}", "p3") for n in range(20)]
    before, after = (
        rows_of(getattr(queries, name)(spark, data_dir).select(*columns))
        for data_dir in (tangled_dir, write_export(tmp_path, **tables))
    )
    assert before and after == [(*row[:-1], pytest.approx(row[-1])) for row in before]


@pytest.mark.parametrize("name", ["late_delivery_model", "freight_estimate_model"])
def test_no_target_leakage_from_scored_rows(spark, tmp_path, name):
    def get_predictions(status, delivered_at, freight):
        tables = generate_dirty_tables(seed=1)
        for n in range(20):
            train_times = {
                "bought": "2025-01-01 10:00:00",
                "promised": "2025-01-10 00:00:00",
            }
            train_delivered_at = f"2025-01-{n + 2:02} 10:00:00"
            tables["raw_orders"].append(
                order(
                    f"earlier{n}", f"c{n}", delivered=train_delivered_at, **train_times
                )
            )
            tables["raw_order_items"].append(
                item(f"earlier{n}", seller=[None, "s1", "s2"][n % 3])
            )
            test_times = (
                "2025-08-01 10:00:00",
                delivered_at,
                delivered_at,
                delivered_at,
                "2025-08-10 00:00:00",
            )
            tables["raw_orders"].append((f"later{n}", f"c{n}", status, *test_times))
            tables["raw_order_items"].append(
                item(f"later{n}", freight=freight, due="2025-08-03 10:00:00")
            )
        result = getattr(queries, name)(
            spark, write_export(tmp_path / status, **tables)
        )
        return [
            prediction
            for _, prediction in rows_of(result.select("order_id", result.columns[-1]))
        ]

    baseline_predictions = get_predictions("delivered", "2025-08-02 10:00:00", 1.0)
    assert len(set(baseline_predictions)) > 1
    assert get_predictions("shipped", "2025-09-20 10:00:00", 500.0) == pytest.approx(
        baseline_predictions
    )


def test_injected_payment_anomalies_are_flagged_with_reasons(spark, tmp_path):
    order_ids = [f"o{n}" for n in range(200)]
    payments = [payment(order_id, 100.0) for order_id in order_ids[3:]]
    payments += [
        payment("o0", 100.0, kind="gift"),
        payment("o1", 100.0, installments=90),
    ]
    payments += [
        payment("o2", 5.0, sequence_number) for sequence_number in range(1, 21)
    ]
    data_dir = write_export(
        tmp_path,
        raw_orders=[order(order_id) for order_id in order_ids],
        raw_order_items=[item(order_id, price=100.0) for order_id in order_ids],
        raw_order_payments=payments,
    )
    anomalies_df = queries.payment_anomaly_scores(spark, data_dir).where(
        "anomaly_score > 0"
    )
    assert rows_of(anomalies_df.select("order_id", "main_reason")) == [
        ("o0", "unknown_payment_type"),
        ("o1", "tiny_installments"),
        ("o2", "number_of_payments"),
    ]


def test_long_purchase_history_pairs_products_within_context_window(spark):
    size = 10_500
    history_df = spark.range(size).selectExpr(
        "explode(array('a', 'b')) AS customer_id",
        "id AS first_bought",
        "id AS rank",
        f"{size} AS owned",
        "2 AS buyers",
    )
    expected = [
        (a, b, 2)
        for a in range(size)
        for b in range(max(a - 4, 0), min(a + 5, size))
        if a != b
    ]
    assert (
        rows_of(mine_association_rules(history_df, context_steps=4).drop("confidence"))
        == expected
    )


def test_category_without_recent_sales_gets_small_positive_forecast(export):
    days = [
        date(year, month, day)
        for year in (2024, 2025)
        for month in range(1, 13)
        for day in range(1, 29, 2)
    ]
    orders = [order(str(day), bought=f"{day} 10:00:00") for day in days]
    items = [item(row[0]) for row in orders] + [item("2024-01-01", "p2")]
    marts = make_shop_export(
        export,
        orders,
        raw_order_items=items,
        raw_products=[product("p1"), product("p2", "jogos")],
    )
    forecast_df = forecast_demand(
        marts.orders, marts.items, marts.products, date(2025, 8, 4), weeks=1
    )
    games_forecast, hammocks_forecast = (row[-1] for row in rows_of(forecast_df))
    assert 0 < games_forecast < 0.01 * hammocks_forecast
