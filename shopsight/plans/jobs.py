"""Ready-to-run jobs: each takes a session and the folder holding the shop tables and returns the
result DataFrame with the report's default parameters.

``AS_OF`` is the date reports are computed for: the day the order snapshot was taken. Pass a
different date to the operator functions to report as of another day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import (approx, baskets, channels, cohorts, customers, deliveries, facts, feed,
                                 kpi, marketing, models, people, products, quality, residence,
                                 restatement, rfm, sales, sequences)
from shopsight.plans import accounts, merge, sales_mart, shared_customers, views
from shopsight.session import table_dir, work_dir
from shopsight.sinks.versioned import commit, read_version
from shopsight.sources.tables import load_tables, read_table

AS_OF = date(2025, 9, 30)
CHURN_CUTOFF = date(2025, 3, 31)
YEAR_BEFORE = date(2024, 9, 30)


def _t(spark: SparkSession, location: str):
    return load_tables(spark, location)


# Shared relations
def net_lines(spark: SparkSession, location: str) -> DataFrame:
    return facts.net_lines_report(_t(spark, location))


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    return facts.order_totals(_t(spark, location))


def customer_metrics(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_metrics(_t(spark, location), AS_OF)


def customer_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return facts.customer_cohorts(_t(spark, location))


def customer_monthly_activity(spark: SparkSession, location: str) -> DataFrame:
    return facts.customer_monthly_activity(_t(spark, location))


def cohort_activity(spark: SparkSession, location: str) -> DataFrame:
    return facts.cohort_activity(_t(spark, location))


def cohort_sizes(spark: SparkSession, location: str) -> DataFrame:
    return facts.cohort_sizes(_t(spark, location))


def customer_revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    return facts.customer_revenue_by_month(_t(spark, location))


def customer_ltv(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_ltv(_t(spark, location))


def product_order_counts(spark: SparkSession, location: str) -> DataFrame:
    return facts.product_order_counts(_t(spark, location))


def product_pairs(spark: SparkSession, location: str) -> DataFrame:
    return baskets.product_pairs(_t(spark, location))


def monthly_metrics(spark: SparkSession, location: str) -> DataFrame:
    return kpi.monthly_metrics(_t(spark, location), AS_OF)


# Sales overview
def business_summary(spark: SparkSession, location: str) -> DataFrame:
    return sales.business_summary(_t(spark, location))


def monthly_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    return sales.monthly_revenue_trend(_t(spark, location), AS_OF)


def customers_by_state(spark: SparkSession, location: str) -> DataFrame:
    return sales.customers_by_state(_t(spark, location))


def category_sales(spark: SparkSession, location: str) -> DataFrame:
    return sales.category_sales(_t(spark, location))


def time_to_first_purchase(spark: SparkSession, location: str) -> DataFrame:
    return sales.time_to_first_purchase(_t(spark, location))


def age_group_sales(spark: SparkSession, location: str) -> DataFrame:
    return sales.age_group_sales(_t(spark, location), AS_OF)


def weekday_pattern(spark: SparkSession, location: str) -> DataFrame:
    return sales.weekday_pattern(_t(spark, location))


def month_seasonality(spark: SparkSession, location: str) -> DataFrame:
    return sales.month_seasonality(_t(spark, location))


def quarterly_revenue(spark: SparkSession, location: str) -> DataFrame:
    return sales.quarterly_revenue(_t(spark, location))


def category_margins(spark: SparkSession, location: str) -> DataFrame:
    return sales.category_margins(_t(spark, location))


def rolling_7_day_revenue(spark: SparkSession, location: str) -> DataFrame:
    return sales.rolling_7_day_revenue(_t(spark, location))


def revenue_by_category_state_year(spark: SparkSession, location: str) -> DataFrame:
    return sales.revenue_by_category_state_year(_t(spark, location))


# RFM
def rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    return rfm.rfm_scores(_t(spark, location), AS_OF)


def rfm_segments(spark: SparkSession, location: str) -> DataFrame:
    return rfm.rfm_segments(_t(spark, location), AS_OF)


def rfm_segments_compat(spark: SparkSession, location: str) -> DataFrame:
    return rfm.rfm_segments(_t(spark, location), AS_OF, compat=True)


def rfm_segment_summary(spark: SparkSession, location: str) -> DataFrame:
    return rfm.rfm_segment_summary(_t(spark, location), AS_OF)


# Products and baskets
def product_metrics(spark: SparkSession, location: str) -> DataFrame:
    return products.product_metrics(_t(spark, location))


def product_metrics_compat(spark: SparkSession, location: str) -> DataFrame:
    return products.product_metrics(_t(spark, location), compat=True)


def top_products(spark: SparkSession, location: str) -> DataFrame:
    return products.top_products(_t(spark, location))


def category_performance(spark: SparkSession, location: str) -> DataFrame:
    return products.category_performance(_t(spark, location))


def product_velocity(spark: SparkSession, location: str) -> DataFrame:
    return products.product_velocity(_t(spark, location), AS_OF)


def returns_rate_by_category(spark: SparkSession, location: str) -> DataFrame:
    return products.returns_rate_by_category(_t(spark, location))


def cross_sell_pairs(spark: SparkSession, location: str) -> DataFrame:
    return baskets.cross_sell_pairs(_t(spark, location))


def cross_sell_revenue(spark: SparkSession, location: str) -> DataFrame:
    return baskets.cross_sell_revenue(_t(spark, location))


def frequent_product_sets(spark: SparkSession, location: str) -> DataFrame:
    return baskets.frequent_product_sets(_t(spark, location))


def association_rules(spark: SparkSession, location: str) -> DataFrame:
    return baskets.association_rules(_t(spark, location))


# Cohorts and lifetime value
def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.cohort_retention(_t(spark, location))


def cohort_revenue(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.cohort_revenue(_t(spark, location))


def ltv_segments(spark: SparkSession, location: str) -> DataFrame:
    return customers.ltv_segments(_t(spark, location))


# KPIs and headline metrics
def kpi_dashboard(spark: SparkSession, location: str) -> DataFrame:
    return kpi.kpi_dashboard(_t(spark, location), AS_OF)


def mom_growth(spark: SparkSession, location: str) -> DataFrame:
    return kpi.mom_growth(_t(spark, location), AS_OF)


def top_customer_revenue(spark: SparkSession, location: str) -> DataFrame:
    return customers.top_customer_revenue(_t(spark, location))


def churn_risk(spark: SparkSession, location: str) -> DataFrame:
    return customers.churn_risk(_t(spark, location), AS_OF)


def value_segments(spark: SparkSession, location: str) -> DataFrame:
    return customers.value_segments(_t(spark, location))


def value_segments_compat(spark: SparkSession, location: str) -> DataFrame:
    return customers.value_segments(_t(spark, location), compat=True)


# Customers
def customer_360(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_360(_t(spark, location), AS_OF)


def inter_purchase_gaps(spark: SparkSession, location: str) -> DataFrame:
    return customers.inter_purchase_gaps(_t(spark, location))


def duplicate_customer_accounts(spark: SparkSession, location: str) -> DataFrame:
    return customers.duplicate_customer_accounts(_t(spark, location))


def assign_customer_keys(spark: SparkSession, location: str) -> DataFrame:
    return customers.assign_customer_keys(_t(spark, location))


def top_customers_per_state(spark: SparkSession, location: str) -> DataFrame:
    return customers.top_customers_per_state(_t(spark, location))


# Marketing
def campaign_performance(spark: SparkSession, location: str) -> DataFrame:
    return marketing.campaign_performance(_t(spark, location))


def channel_acquired_revenue(spark: SparkSession, location: str) -> DataFrame:
    return marketing.channel_acquired_revenue(_t(spark, location))


# Status feed
def apply_status_feed(spark: SparkSession, location: str) -> DataFrame:
    return merge.store_current_statuses(_t(spark, location),
                                        table_dir(spark, "orders", location))


def late_event_audit(spark: SparkSession, location: str) -> DataFrame:
    return feed.late_event_audit(_t(spark, location))


def fulfilment_times(spark: SparkSession, location: str) -> DataFrame:
    return feed.fulfilment_times(_t(spark, location))


def status_funnel_by_month(spark: SparkSession, location: str) -> DataFrame:
    return feed.status_funnel_by_month(_t(spark, location))


def orders_while_waiting(spark: SparkSession, location: str) -> DataFrame:
    return deliveries.orders_while_waiting(_t(spark, location))


# Data quality
def table_counts(spark: SparkSession, location: str) -> DataFrame:
    return quality.table_counts(_t(spark, location))


def validate_constraints(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_constraints(_t(spark, location))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, location))


def quarantine_order_lines(spark: SparkSession, location: str) -> DataFrame:
    return merge.store_checked_lines(_t(spark, location),
                                     table_dir(spark, "lines/clean", location),
                                     table_dir(spark, "lines/quarantine", location))


def deduplicate_order_lines(spark: SparkSession, location: str) -> DataFrame:
    return merge.store_distinct_lines(_t(spark, location), table_dir(spark, "lines/distinct", location))


# Approximate
def approx_active_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_active_customers_by_month(_t(spark, location))


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_t(spark, location))


def approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_top_products(_t(spark, location))


def shared_subcategory_customers(spark: SparkSession, location: str) -> DataFrame:
    """Stores the monthly sketches of all history, then answers from them."""
    root = work_dir(spark, "customer-sketches")
    shared_customers.add_months(_t(spark, location), root, upto="9999-11")
    return shared_customers.shared_customers(spark, root)


# Models
def churn_propensity_model(spark: SparkSession, location: str) -> DataFrame:
    return models.churn_propensity(_t(spark, location), CHURN_CUTOFF)


def customer_value_clusters(spark: SparkSession, location: str) -> DataFrame:
    return models.customer_value_clusters(_t(spark, location), AS_OF)


def predicted_customer_value(spark: SparkSession, location: str) -> DataFrame:
    return models.predicted_customer_value(_t(spark, location), YEAR_BEFORE)


def next_month_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    return models.next_month_revenue_forecast(_t(spark, location), AS_OF)


# Further shop reports
def payment_method_mix(spark: SparkSession, location: str) -> DataFrame:
    return sales.payment_method_mix(_t(spark, location))


def shipping_cost_share(spark: SparkSession, location: str) -> DataFrame:
    return sales.shipping_cost_share(_t(spark, location))


def repeat_purchase_rate(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.repeat_purchase_rate(_t(spark, location), AS_OF)


def basket_size_distribution(spark: SparkSession, location: str) -> DataFrame:
    return baskets.basket_size_distribution(_t(spark, location))


def discount_effect(spark: SparkSession, location: str) -> DataFrame:
    return sales.discount_effect(_t(spark, location))


def second_purchase_curve(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.second_purchase_curve(_t(spark, location), AS_OF)


def new_vs_returning_revenue(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.new_vs_returning_revenue(_t(spark, location))


def campaign_return_on_cost(spark: SparkSession, location: str) -> DataFrame:
    return marketing.campaign_return_on_cost(_t(spark, location))


def monthly_profit_and_loss(spark: SparkSession, location: str) -> DataFrame:
    return sales.monthly_profit_and_loss(_t(spark, location))


def rfm_segment_migration(spark: SparkSession, location: str) -> DataFrame:
    return rfm.rfm_segment_migration(_t(spark, location), YEAR_BEFORE, AS_OF)


def product_recommendations(spark: SparkSession, location: str) -> DataFrame:
    return baskets.product_recommendations(_t(spark, location))


def daily_order_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Stores the status history of every order and counts the backlog from it."""
    root = table_dir(spark, "status-history", location)
    version = commit(feed.status_history(_t(spark, location)), root)
    return feed.daily_order_backlog(read_version(spark, root, version=version), AS_OF)


def channel_revenue_credit(spark: SparkSession, location: str) -> DataFrame:
    return channels.channel_revenue_credit(_t(spark, location))


def purchase_sequences(spark: SparkSession, location: str) -> DataFrame:
    return sequences.purchase_sequences(_t(spark, location))


def revenue_restatement(spark: SparkSession, location: str) -> DataFrame:
    return restatement.revenue_restatement(_t(spark, location), AS_OF)


def revenue_by_residence(spark: SparkSession, location: str) -> DataFrame:
    """Stores the address history of every customer and looks up each order's state in it."""
    t, root = _t(spark, location), table_dir(spark, "address-history", location)
    moves = read_table(spark, location, "customer_moves")
    version = commit(residence.address_history(t.customers, moves), root)
    return residence.revenue_by_residence(t, read_version(spark, root, version=version))


def match_taken_over_customers(spark: SparkSession, location: str) -> DataFrame:
    """Stores which person each account belongs to and lists people with several accounts."""
    root = table_dir(spark, "account-owners", location)
    version = commit(people.account_owners(read_table(spark, location, "customers"),
                                           read_table(spark, location, "partner_customers")), root)
    return people.shared_accounts(read_version(spark, root, version=version))


# Stored tables and views for other users
def merge_duplicate_customers(spark: SparkSession, location: str) -> DataFrame:
    return accounts.merge_duplicate_customers(_t(spark, location),
                                              table_dir(spark, "accounts", location))


def build_sales_mart(spark: SparkSession, location: str) -> DataFrame:
    return sales_mart.build_sales_mart(_t(spark, location),
                                       table_dir(spark, "sales-mart", location))


def register_analysis_views(spark: SparkSession, location: str) -> DataFrame:
    return views.register_analysis_views(_t(spark, location), AS_OF)
