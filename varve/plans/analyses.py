"""On-demand reports and data quality checks built from raw tables (bronze or extracts)."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from varve.models import segments
from varve.quality import anomalies, keys, lateness, orders, profile
from varve.reports import (
    current,
    estimates,
    households,
    order_documents,
    products,
    sales,
)
from varve.sources import catalog
from varve.sources.catalog import TableSource
from varve.sources.extracts import ORDER_DOCUMENTS

Analysis = Callable[[TableSource], DataFrame]


def _bind_inputs(build: Callable[..., DataFrame], *table_names: str) -> Analysis:
    return lambda source: build(*map(source.read, table_names))


def _bind_versioned_tables(
    build: Callable[[Mapping[str, DataFrame]], DataFrame],
) -> Analysis:
    return lambda source: build(
        {name: source.read(name) for name in catalog.VERSION_KEYS}
    )


ANALYSES: dict[str, Analysis] = {
    "current_lines": _bind_inputs(
        current.current_lines_with_counts, catalog.ORDER_LINES
    ),
    "customer_history": _bind_inputs(current.customer_periods, catalog.CUSTOMERS),
    "product_discount_lines": _bind_inputs(
        products.monthly_discount_lines, catalog.ORDER_LINES, catalog.PRODUCTS
    ),
    "sales_line_fact": products.sales_line_fact,
    "monthly_country_rollup": _bind_inputs(
        sales.monthly_country_rollup,
        catalog.ORDERS,
        catalog.TERRITORIES,
        catalog.COUNTRIES,
    ),
    "top_customers": _bind_inputs(sales.top_customers, catalog.ORDERS),
    "sales_by_assigned_territory": _bind_inputs(
        sales.sales_by_assigned_territory, catalog.ORDERS, catalog.ASSIGNMENTS
    ),
    "linked_customers": _bind_inputs(households.customer_groups, catalog.ORDERS),
    "customer_segments": _bind_inputs(
        lambda df: segments.segment_customers(segments.build_rfm_profiles(df)),
        catalog.ORDERS,
    ),
    "order_value_quantiles": _bind_inputs(
        estimates.order_value_quantiles, catalog.ORDERS
    ),
    "frequent_products": _bind_inputs(estimates.frequent_products, catalog.ORDER_LINES),
    "web_order_totals": _bind_inputs(order_documents.order_totals, ORDER_DOCUMENTS),
    "web_order_entries": _bind_inputs(order_documents.order_entries, ORDER_DOCUMENTS),
    "order_profile": _bind_inputs(profile.profile_columns, catalog.ORDERS),
    "join_losses": keys.join_losses,
    "repeated_keys": keys.piled_up_versions,
    "unreconciled_orders": _bind_inputs(
        orders.unreconciled_orders, catalog.ORDERS, catalog.ORDER_LINES
    ),
    "offer_breaches": _bind_inputs(
        orders.offer_breaches,
        catalog.ORDERS,
        catalog.ORDER_LINES,
        catalog.OFFERS,
        catalog.OFFER_PRODUCTS,
    ),
    "late_rows_missed": _bind_versioned_tables(lateness.missed_by_weekly_runs),
    "load_anomalies": _bind_versioned_tables(anomalies.load_anomalies),
}
