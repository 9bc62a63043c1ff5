"""Registry of the jobs and live tables exposed by the CLI, keyed by name."""

from collections.abc import Callable
from functools import partial

from tillwatch.models import (
    churn,
    demand,
    host_anomalies,
    recommendations,
    reorders,
    segments,
)
from tillwatch.plans.audits import feeds as feed_audits
from tillwatch.plans.audits import orders as order_audits
from tillwatch.plans.audits import reconciliation, warehouse
from tillwatch.plans.hosts import capacity, leaks, statistics
from tillwatch.plans.loading import daily_tables, order_merge, user_profiles
from tillwatch.plans.nightly import backfill, reports
from tillwatch.plans.products import affinity, centrality
from tillwatch.plans.sales import best_sellers, buyers, revenue
from tillwatch.plans.traffic import anomalies, visits
from tillwatch.plans.traffic import dashboard as dashboard_history
from tillwatch.plans.users import activity, cohorts, sketches
from tillwatch.plans.views import accounts as account_views
from tillwatch.plans.views import events as event_views
from tillwatch.plans.views import hosts as host_views
from tillwatch.plans.views import sales as sales_views
from tillwatch.sources.schemas import FEEDS
from tillwatch.streaming import dashboard
from tillwatch.streaming.accounts import active_users, bounded_users, sessions, signups
from tillwatch.streaming.feeds import archive, delivery, ingest, outages
from tillwatch.streaming.hosts import alerts, monitor
from tillwatch.streaming.orders import baskets, totals
from tillwatch.streaming.orders import best_sellers as live_best_sellers


def _index_by_name(*jobs: Callable, prefix: str = "") -> dict[str, Callable]:
    return {job.__name__.removeprefix(prefix): job for job in jobs}


# Each job takes a SparkSession, a run date, a source and a target.
NIGHTLY_JOBS = _index_by_name(
    reports.publish_sales_report,
    reports.publish_top_products,
    reports.publish_active_users,
    reports.publish_registrations,
    prefix="publish_",
)

# Each job takes a SparkSession and a source, and returns a DataFrame.
BATCH_JOBS = _index_by_name(
    reports.yesterday_sales_report,
    reports.yesterday_top_products,
    reports.yesterday_active_users,
    reports.yesterday_registrations,
    backfill.daily_reports_backfill,
    daily_tables.load_daily_tables,
    daily_tables.priced_order_lines,
    order_merge.merge_order_feed,
    user_profiles.user_activity_upsert,
    feed_audits.message_reject_report,
    feed_audits.feed_lateness_profile,
    feed_audits.feed_resend_report,
    warehouse.warehouse_day_gaps,
    warehouse.price_list_audit,
    order_audits.order_integrity_audit,
    order_audits.revenue_overcount_audit,
    reconciliation.reconcile_live_daily_sales,
    reconciliation.reconcile_live_daily_users,
    revenue.sales_cube,
    revenue.sales_trend,
    revenue.top_products_by_segment,
    revenue.order_value_distribution,
    best_sellers.daily_product_ranking,
    best_sellers.product_abc_classes,
    buyers.buyer_rfm,
    buyers.repeat_purchase_rates,
    buyers.daily_conversion,
    activity.rolling_active_users,
    activity.user_growth_accounting,
    activity.login_streaks,
    activity.platform_overlap,
    cohorts.cohort_retention,
    cohorts.cohort_revenue,
    cohorts.signup_funnel,
    sketches.approx_period_active_users,
    affinity.products_bought_together,
    affinity.frequent_baskets,
    affinity.product_families,
    affinity.approx_similar_products,
    centrality.product_centrality,
    dashboard_history.dashboard_ticks,
    dashboard_history.intraday_podium_history,
    dashboard_history.intraday_sales_pace,
    anomalies.hourly_traffic_anomalies,
    anomalies.robot_accounts,
    visits.peak_concurrent_users,
    visits.order_login_attribution,
    statistics.host_hourly_rollup,
    statistics.approx_host_percentiles,
    capacity.cluster_load_vs_traffic,
    capacity.host_cpu_traffic_model,
    leaks.host_memory_leaks,
)
MODELS = _index_by_name(
    churn.user_churn_scores,
    reorders.reorder_prediction,
    recommendations.product_recommendations,
    segments.buyer_segments,
    demand.product_demand_forecast,
    host_anomalies.host_anomaly_detection,
)
VIEWS = _index_by_name(
    sales_views.yesterdays_lines,
    sales_views.condensed_price_list,
    sales_views.matched_lines,
    sales_views.named_client_lines,
    sales_views.listed_lines,
    sales_views.counted_orders,
    sales_views.daily_order_counts,
    sales_views.daily_revenue,
    sales_views.sales_history,
    sales_views.daily_product_sales,
    sales_views.daily_best_sellers,
    sales_views.padded_best_sellers,
    sales_views.podium_history,
    account_views.counted_logins,
    account_views.active_user_history,
    account_views.registration_history,
    account_views.republish_registrations,
    event_views.order_feed_lines,
    event_views.order_feed_sales,
    event_views.account_events,
    event_views.feed_logins,
    event_views.signup_events,
    event_views.feed_registrations,
    event_views.order_message_windows,
    event_views.login_message_days,
    event_views.delivery_history,
    host_views.host_samples,
    host_views.host_readings,
    host_views.cpu_means,
    host_views.memory_means,
    host_views.disk_means,
    host_views.network_means,
)
REPLAYS = _index_by_name(
    totals.live_order_totals,
    totals.live_sales_today,
    totals.live_sales_by_category,
    totals.live_priced_lines,
    live_best_sellers.live_product_sales,
    live_best_sellers.live_top_products,
    live_best_sellers.live_trending_products,
    live_best_sellers.approx_live_best_sellers,
    baskets.live_order_baskets,
    active_users.live_dau,
    active_users.live_dau_local_midnight,
    active_users.live_dau_by_log_time,
    active_users.approx_live_dau,
    bounded_users.live_dau_bounded_state,
    signups.live_registrations,
    signups.live_signup_activation,
    sessions.live_login_sessions,
    sessions.live_failed_login_alerts,
    monitor.live_host_monitor,
    monitor.live_host_status,
    alerts.live_host_overload_alerts,
    alerts.live_host_silences,
    ingest.ingest_order_messages,
    ingest.ingest_login_messages,
    ingest.ingest_registration_messages,
    ingest.ingest_host_messages,
    delivery.live_partition_activity,
    outages.live_feed_outages,
    archive.archived_order_messages,
    dashboard.registration_documents,
)
BOUNDED_JOBS = {**BATCH_JOBS, **MODELS, **VIEWS, **REPLAYS}

# Each job takes a SparkSession and LiveSettings, and returns a running streaming query. A windowed job's output
# for a day depends only on messages from around that day, so individual days can be recomputed.
WINDOWED_JOBS = {
    **_index_by_name(
        *dashboard.DASHBOARD_JOBS,
        totals.start_sales_today,
        totals.start_sales_by_category,
        live_best_sellers.start_product_sales,
        live_best_sellers.start_trending_products,
        active_users.start_market_dau,
        active_users.start_estimated_dau,
        sessions.start_failed_login_alerts,
        prefix="start_",
    ),
    **{
        f"{feed}_partition_activity": partial(
            delivery.start_partition_activity, feed=feed
        )
        for feed in FEEDS
    },
}
LIVE_JOBS = {
    **WINDOWED_JOBS,
    **_index_by_name(
        totals.start_priced_lines,
        live_best_sellers.start_notable_products,
        baskets.start_order_baskets,
        active_users.start_dau_by_log_time,
        active_users.start_late_logins,
        bounded_users.start_bounded_dau,
        signups.start_signup_activation,
        sessions.start_login_sessions,
        monitor.start_host_status,
        alerts.start_overload_alerts,
        alerts.start_host_silences,
        host_anomalies.start_host_anomalies,
        ingest.start_order_ingest,
        ingest.start_login_ingest,
        ingest.start_registration_ingest,
        ingest.start_host_ingest,
        outages.start_feed_outages,
        prefix="start_",
    ),
    **{f"{feed}_archive": partial(archive.start_archive, feed=feed) for feed in FEEDS},
}

LIVE_TABLES = {
    table.name: table
    for table in (
        *dashboard.DASHBOARD_TABLES,
        totals.SALES_TODAY,
        totals.CATEGORY_SALES,
        totals.PRICED_LINES,
        live_best_sellers.PRODUCT_SALES,
        live_best_sellers.TOP_PRODUCTS,
        live_best_sellers.TRENDING,
        live_best_sellers.SALES_COUNTERS,
        live_best_sellers.FREQUENT_PRODUCTS,
        baskets.BASKET_LINES,
        baskets.PARTIAL_BASKETS,
        baskets.BASKETS,
        active_users.MARKET_DAU,
        active_users.ESTIMATED_DAU,
        active_users.LOG_TIME_DAU,
        active_users.LATE_LOGINS,
        bounded_users.BOUNDED_DAU,
        bounded_users.LOGINS_AFTER_CLOSING,
        signups.LOGIN_TIMES,
        signups.ACTIVATIONS,
        sessions.SESSION_EVENTS,
        sessions.PARTIAL_SESSIONS,
        sessions.SESSIONS,
        sessions.FAILED_LOGIN_ALERTS,
        alerts.HIGH_LOAD_WINDOWS,
        alerts.OVERLOAD_PIECES,
        alerts.OVERLOAD_ALERTS,
        alerts.ENDED_SILENCES,
        alerts.SILENCES,
        host_anomalies.WINDOW_SCORES,
        ingest.ORDER_EVENTS,
        ingest.LOGIN_EVENTS,
        ingest.REGISTRATION_EVENTS,
        *ingest.HOST_SAMPLES.values(),
        *ingest.QUARANTINE_TABLES.values(),
        *delivery.PARTITION_ACTIVITY.values(),
        outages.OUTAGES,
    )
}
SNAPSHOTS = {
    table.name: table
    for table in (
        monitor.HOST_STATUS,
        alerts.KNOWN_HOSTS,
        bounded_users.CLOSED_DAYS,
        outages.MONITORED_RANGE,
    )
}
