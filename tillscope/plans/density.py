"""Kernel density tables behind the distribution charts of the study."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillscope.operators.density import binned_kde, kde
from tillscope.plans.panel import open_days, panel_analysis
from tillscope.plans.summaries import store_competition_distance


@panel_analysis(["Open", "Sales"])
def sales_density_by_store_type(p: DataFrame) -> DataFrame:
    """Exact density of open-day sales per store type on a 200-point grid."""
    return kde(open_days(p), "Sales", by=["StoreType"])


@panel_analysis([])
def distance_density_by_store_type(p: DataFrame) -> DataFrame:
    """Density of competitor distance per store type, each store counted once."""
    return kde(store_competition_distance.of_panel(p), "CompetitionDistance", by=["StoreType"])


@panel_analysis(["Open", "Sales"])
def approx_sales_density_by_store_type(p: DataFrame) -> DataFrame:
    """Binned density of open-day sales per store type, on the exact grid."""
    return binned_kde(open_days(p), "Sales", by=["StoreType"])
