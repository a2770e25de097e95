"""Every analysis as a function of ``(spark, folder)``.

``folder`` holds one Parquet table per order table (see
``mercado.sources.schemas``).  Each job reads only the tables it needs, with
their declared schemas, and returns the lazy result DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mercado.plans import (
    activity,
    backlog,
    customers,
    delivery,
    erasure,
    geography,
    locations,
    models,
    networks,
    payments,
    pipeline,
    products,
    quality,
    recommend,
    reviews,
    sales,
    sellers,
    sequences,
    sites,
    sketches,
    trends,
)
from mercado.session import ensure_checkpoint_dir, new_run_folder
from mercado.sources import TABLES, Tables, ingest, read_table, upsert
from mercado.sources import column_types as _column_types
from mercado.streaming import jobs as streams
from mercado.streaming import unpaid


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Volume over time

def order_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return trends.order_time_range(_t(spark, folder).shop_orders)


def yearly_order_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yearly_order_growth(_t(spark, folder).shop_orders)


def yearly_order_growth_previous_base(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yearly_order_growth(_t(spark, folder).shop_orders, base="previous",
                                      growth_name="growth", view=None)


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_seasonality(_t(spark, folder).shop_orders)


def monthly_order_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_order_growth(_t(spark, folder).shop_orders)


def orders_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return trends.orders_by_time_of_day(_t(spark, folder).shop_orders)


def state_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.state_monthly_orders(t.shop_orders, t.buyers)


def state_monthly_orders_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.state_monthly_orders(t.shop_orders, t.buyers, by_year=True, view=None)


def daily_running_orders(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_running_orders(_t(spark, folder).shop_orders)


def weekday_hour_orders(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekday_hour_orders(_t(spark, folder).shop_orders)


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return trends.order_status_funnel(_t(spark, folder).shop_orders)


def peak_sale_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.peak_sale_days(t.shop_orders, t.order_payments)


# Geography

def geo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return geography.geo_coverage(_t(spark, folder).zip_locations)


def ordering_customer_geo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return geography.ordering_customer_geo_coverage(t.shop_orders, t.buyers, t.zip_locations)


def customer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return geography.customer_distribution(_t(spark, folder).buyers)


def state_order_value(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return geography.state_order_value(t.order_payments, t.shop_orders, t.buyers, t.zip_locations)


def state_order_value_deduped(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return geography.state_order_value_deduped(t.order_payments, t.shop_orders, t.buyers,
                                               t.zip_locations)


def state_order_value_per_order(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return geography.state_order_value_per_order(t.order_payments, t.shop_orders, t.buyers)


def state_freight(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return geography.state_freight(t.order_lines, t.merchants, t.zip_locations)


def freight_extremes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return geography.freight_extremes(t.order_lines, t.merchants, t.zip_locations)


# Delivery

def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_times(_t(spark, folder).shop_orders)


def delivery_time_extremes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery.delivery_time_extremes(t.shop_orders, t.buyers)


def delivery_vs_estimate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery.delivery_vs_estimate(t.shop_orders, t.buyers)


def fastest_delivery_states(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery.fastest_delivery_states(t.shop_orders, t.buyers)


def delivery_leg_times(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery.delivery_leg_times(t.shop_orders, t.buyers)


def monthly_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.monthly_delivery_performance(_t(spark, folder).shop_orders)


def seller_state_late_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery.seller_state_late_share(t.order_lines, t.merchants, t.shop_orders)


def cross_state_flows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery.cross_state_flows(t.order_lines, t.merchants, t.shop_orders, t.buyers)


def distance_delivery_bands(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delivery.distance_delivery_bands(t.order_lines, t.merchants, t.shop_orders,
                                            t.buyers, t.zip_locations)


def orders_under_way(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return backlog.orders_under_way(t.shop_orders, t.buyers)


# Payments

def payment_growth(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payments.payment_growth(t.shop_orders, t.order_payments)


def state_payment_growth(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payments.state_payment_growth(t.shop_orders, t.order_payments, t.buyers)


def payment_type_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payments.payment_type_monthly(t.order_payments, t.shop_orders)


def payment_type_monthly_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payments.payment_type_monthly(t.order_payments, t.shop_orders, n=None, by_year=True)


def installment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return payments.installment_distribution(_t(spark, folder).order_payments)


def installment_distribution_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return payments.installment_distribution(_t(spark, folder).order_payments, n=None,
                                             distinct_orders=True)


def payment_type_share(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_type_share(_t(spark, folder).order_payments)


def installments_by_value_band(spark: SparkSession, folder: str) -> DataFrame:
    return payments.installments_by_value_band(_t(spark, folder).order_payments)


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return payments.order_value_percentiles(_t(spark, folder).order_payments)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payments.payment_reconciliation(t.order_payments, t.order_lines)


# Catalog

def column_types(spark: SparkSession, folder: str, table: str = "buyers") -> DataFrame:
    """Columns of a table as the load step writes it."""
    out = new_run_folder(spark, "column_types")
    ingest.ingest_table(spark, _t(spark, folder)[table], table, out)
    return _column_types(spark, spark.read.parquet(os.path.join(out, "clean", table)))


# Loading, reports and maintained tables

def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_raw_tables(spark, folder, new_run_folder(spark, "ingest_raw_tables"))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ingest.duplicate_row_report({n: t[n] for n in TABLES})


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ingest.referential_integrity_report(
        {n: t[n] for n in TABLES}, new_run_folder(spark, "referential_integrity_report"))


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order table into a new persistent table twice: the second
    merge of the same rows must leave the table as it is."""
    table = new_run_folder(spark, "upsert_orders")
    upsert.upsert_orders(spark, read_table(spark, folder, "shop_orders"), table, "first")
    return upsert.upsert_orders(spark, read_table(spark, folder, "shop_orders"), table, "rerun")


def run_all_analyses(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.run_all_analyses(spark, folder, new_run_folder(spark, "run_all_analyses"))


def daily_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    kpis = pipeline.daily_order_kpis(t.shop_orders, t.buyers, t.order_lines, t.order_payments)
    return pipeline.write_daily_order_kpis(kpis, new_run_folder(spark, "daily_order_kpis"))


def order_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    facts = pipeline.order_fact_table(t.shop_orders, t.buyers, t.order_lines, t.order_payments,
                                      t.order_reviews)
    return pipeline.write_order_fact_table(facts, new_run_folder(spark, "order_fact_table"))


def order_timestamp_checks(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "order_timestamp_checks")
    summary = quality.order_timestamp_checks(_t(spark, folder).shop_orders,
                                             os.path.join(out, "quarantine"))
    return _written(summary, os.path.join(out, "summary"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


# People

def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.repeat_customers(t.shop_orders, t.buyers, t.order_payments)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.customer_rfm(t.shop_orders, t.buyers, t.order_payments)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.cohort_retention(t.shop_orders, t.buyers)


def person_identity_map(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.person_identity_map(t.buyers, t.shop_orders)


def person_address_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _written(customers.person_address_history(t.shop_orders, t.buyers),
                    new_run_folder(spark, "person_address_history"))


def active_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily sketches, then answer from them alone."""
    ensure_checkpoint_dir(spark)
    t = _t(spark, folder)
    summaries = activity.daily_persons(t.shop_orders, t.buyers, t.partner_sales)
    return activity.active_persons(_written(summaries, new_run_folder(spark, "active_persons")))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = _t(spark, folder)
    return sequences.purchase_sequences(t.partner_sales, t.catalog_products)


def inactive_person_erasure(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return erasure.erase_inactive_persons({name: t[name] for name in erasure.ERASED_TABLES},
                                          new_run_folder(spark, "inactive_person_erasure"))


# Locations

def zip_location_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return _written(locations.zip_location_dedupe(_t(spark, folder).zip_locations),
                    new_run_folder(spark, "zip_location_dedupe"))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return locations.city_name_variants(_t(spark, folder).zip_locations)


def zip_coordinate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return locations.zip_coordinate_outliers(_t(spark, folder).zip_locations)


def buyer_location_clean(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _written(locations.buyer_location_clean(t.buyers, t.zip_locations),
                    new_run_folder(spark, "buyer_location_clean"))


def merchant_city_clean(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return locations.merchant_city_clean(t.merchants, t.zip_locations)


def warehouse_sites(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = _t(spark, folder)
    return sites.warehouse_sites(t.shop_orders, t.buyers, t.zip_locations)


# Products and sellers

def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.product_performance(t.order_lines, t.order_reviews, t.catalog_products)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.category_revenue(t.order_lines, t.catalog_products)


def category_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.category_monthly_trend(t.order_lines, t.shop_orders, t.catalog_products)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return products.basket_size_distribution(_t(spark, folder).order_lines)


def category_pair_copurchase(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.category_pair_copurchase(t.order_lines, t.catalog_products)


def shipping_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.shipping_limit_breaches(t.order_lines, t.shop_orders)


def freight_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.freight_share_by_category(t.order_lines, t.catalog_products)


def freight_by_weight_band(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.freight_by_weight_band(t.order_lines, t.catalog_products)


def category_review_extremes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.category_review_extremes(t.order_lines, t.catalog_products, t.order_reviews)


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.seller_scorecard(t.order_lines, t.shop_orders, t.order_reviews)


def seller_monthly_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.seller_monthly_revenue_rank(t.order_lines, t.shop_orders)


def seller_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.seller_activity(t.order_lines, t.shop_orders)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_outliers(_t(spark, folder).order_lines)


def product_attribute_checks(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_attribute_checks(_t(spark, folder).catalog_products)


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.cancellation_rates(t.shop_orders, t.buyers)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.sales_cube(t.order_lines, t.shop_orders, t.buyers, t.catalog_products)


def revenue_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sales.revenue_growth_drivers(t.order_lines, t.shop_orders, t.catalog_products)


def seller_payment_split(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statements, written with a folder for each month."""
    t = _t(spark, folder)
    statements = sellers.seller_payment_split(t.order_payments, t.order_lines, t.shop_orders)
    out = new_run_folder(spark, "seller_payment_split")
    statements.write.partitionBy("month").parquet(out)
    return spark.read.schema(statements.schema).parquet(out).select(*statements.columns)


def nearer_seller_options(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sellers.nearer_seller_options(t.order_lines, t.shop_orders, t.buyers, t.merchants, t.zip_locations)


def seller_rating_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sellers.seller_rating_at_sale(t.partner_sales, t.partner_reviews)


def seller_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "seller_churn_risk")
    scored = sellers.seller_churn_risk(_t(spark, folder).partner_sales, os.path.join(out, "model"))
    return _written(scored, os.path.join(out, "predictions"))


# Reviews

def state_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reviews.state_review_scores(t.order_reviews, t.shop_orders, t.buyers)


def review_score_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reviews.review_score_by_delivery(t.order_reviews, t.shop_orders)


def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_response_times(_t(spark, folder).order_reviews)


def review_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _written(reviews.review_text_clean(_t(spark, folder).order_reviews),
                    new_run_folder(spark, "review_text_clean"))


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_word_counts(_t(spark, folder).order_reviews)


def shared_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reviews.shared_review_ids(t.order_reviews, t.shop_orders, t.buyers)


# Approximate answers

def approx_persons_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sketches.approx_persons_by_state(t.shop_orders, t.buyers)


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sketches.approx_delivery_quantiles(t.shop_orders, t.buyers)


def frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.frequent_products(_t(spark, folder).order_lines)


# Streams, run over the table as it lies in the folder

def stream_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_order_upsert(spark, folder, new_run_folder(spark, "stream_order_upsert"))


def stream_order_lines_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_order_lines_dedupe(spark, folder,
                                             new_run_folder(spark, "stream_order_lines_dedupe"))


def stream_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_hourly_orders(spark, folder, _t(spark, folder).buyers,
                                        new_run_folder(spark, "stream_hourly_orders"))


def stream_late_order_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_late_order_cutoff(spark, folder,
                                            new_run_folder(spark, "stream_late_order_cutoff"))


def stream_state_sliding_orders(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_state_sliding_orders(spark, folder, _t(spark, folder).buyers,
                                               new_run_folder(spark, "stream_state_sliding_orders"))


def stream_buyer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_buyer_sessions(spark, folder, _t(spark, folder).buyers,
                                         new_run_folder(spark, "stream_buyer_sessions"))


def stream_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_payment_totals(spark, folder, new_run_folder(spark, "stream_payment_totals"))


def stream_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return unpaid.stream_order_payments(spark, folder, new_run_folder(spark, "stream_order_payments"))


def stream_low_review_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return streams.stream_low_review_alerts(spark, folder, t.shop_orders, t.buyers, t.order_lines,
                                            new_run_folder(spark, "stream_low_review_alerts"))


def incremental_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return streams.incremental_daily_kpis(spark, folder, t.buyers, t.order_lines, t.order_payments,
                                          new_run_folder(spark, "incremental_daily_kpis"))


# Networks

def state_flow_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return networks.state_flow_pagerank(t.order_lines, t.merchants, t.shop_orders, t.buyers)


def seller_buyer_components(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return networks.seller_buyer_components(t.order_lines, t.shop_orders, t.buyers)


# Learned answers

def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.buyer_segments(t.shop_orders, t.buyers, t.order_payments)


def low_review_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = new_run_folder(spark, "low_review_risk_model")
    scored = models.low_review_risk_model(t.shop_orders, t.order_lines, t.order_payments,
                                          t.order_reviews, t.buyers, os.path.join(out, "model"))
    return _written(scored, os.path.join(out, "predictions"))


def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = new_run_folder(spark, "delivery_days_model")
    scored = models.delivery_days_model(t.shop_orders, t.order_lines, t.merchants, t.buyers,
                                        t.catalog_products, t.zip_locations,
                                        os.path.join(out, "model"))
    return _written(scored, os.path.join(out, "predictions"))


def review_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_folder(spark, "review_sentiment_model")
    scored = models.review_sentiment_model(_t(spark, folder).order_reviews,
                                           model_path=os.path.join(out, "model"))
    return _written(scored, os.path.join(out, "predictions"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _written(recommend.product_recommendations(t.shop_orders, t.order_lines, t.buyers),
                    new_run_folder(spark, "product_recommendations"))


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's hits; the share of persons hit is written beside them."""
    out = new_run_folder(spark, "recommendation_hit_rate")
    hits = _written(recommend.held_out_hits(_t(spark, folder).partner_sales), os.path.join(out, "hits"))
    _written(recommend.hit_shares(hits), os.path.join(out, "shares"))
    return hits


def daily_order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.daily_order_forecast(t.shop_orders, t.buyers)
