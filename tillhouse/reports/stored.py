"""Reports that read a loaded warehouse, however it was fed, instead of the source tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.audit import failures, runs
from tillhouse.audit.trail import AuditTrail
from tillhouse.layout import DAILY_SALES
from tillhouse.plans.marts import StarSchema
from tillhouse.quality.contents import all_facts, raw_column_fill
from tillhouse.quality.orders import total_mismatches, wide_table_bridge
from tillhouse.quality.verification import row_count_reconciliation
from tillhouse.reports import customers, products, sales
from tillhouse.sources.warehouse import Warehouse

StoredReport = Callable[[Warehouse], DataFrame]


def _bind_to_star(report: Callable[..., DataFrame], *table_names: str) -> StoredReport:
    """Bind a report to the named curated tables, or to the whole star schema if none are given."""

    def run(warehouse: Warehouse) -> DataFrame:
        star = StarSchema.from_warehouse(warehouse)
        return (
            report(*(getattr(star, name) for name in table_names))
            if table_names
            else report(star)
        )

    return run


def _bind_to_daily_sales(report: Callable[[DataFrame], DataFrame]) -> StoredReport:
    return lambda warehouse: report(warehouse.gold[DAILY_SALES].read())


def _bind_to_audit_log(report: Callable[[DataFrame], DataFrame]) -> StoredReport:
    return lambda warehouse: report(AuditTrail(warehouse).log())


STORED_REPORTS: dict[str, StoredReport] = {
    "top_sales_days": _bind_to_star(sales.best_days, "orders"),
    "daily_sales_trend": _bind_to_daily_sales(sales.trend),
    "unusual_sales_days": _bind_to_daily_sales(sales.unusual_days),
    "sales_cube": _bind_to_star(sales.cube),
    "product_category_performance": _bind_to_star(
        products.category_performance, "lines", "products"
    ),
    "top_products_per_category": _bind_to_star(
        products.best_per_category, "lines", "products"
    ),
    "products_bought_together": _bind_to_star(products.bought_together, "lines"),
    "customer_churn_risk": _bind_to_star(customers.churn_risk, "orders", "customers"),
    "customer_rfm_scores": _bind_to_star(customers.rfm_scores, "orders", "customers"),
    "cohort_lifetime_value": _bind_to_star(customers.cohort_values, "orders"),
    "order_total_mismatches": _bind_to_star(total_mismatches, "orders", "lines"),
    "wide_total_bridge": _bind_to_star(wide_table_bridge),
    "reconcile_row_counts": row_count_reconciliation,
    "raw_column_fill": raw_column_fill,
    "all_facts": all_facts,
    "run_outcomes": _bind_to_audit_log(runs.outcomes),
    "step_performance": _bind_to_audit_log(runs.monthly_performance),
    "error_signatures": _bind_to_audit_log(failures.signatures),
}
