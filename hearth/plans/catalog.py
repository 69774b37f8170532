"""Every job of the package by name, for command-line use and checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearth.plans import (approx, loads, markets, models, properties, quality, sales,
                          withdrawals)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "withdrawn_listings": withdrawals.withdrawn_listings,
    "withdrawn_by_market": withdrawals.withdrawn_by_market,
    "listings_by_state": withdrawals.listings_by_state,
    "listings_by_metro": withdrawals.listings_by_metro,
    "withdrawal_state_stats": withdrawals.withdrawal_state_stats,
    "withdrawal_metro_stats": withdrawals.withdrawal_metro_stats,
    "withdrawal_top50_metro_stats": withdrawals.withdrawal_top50_metro_stats,
    "withdrawal_history": withdrawals.withdrawal_history,
    "withdrawal_history_null_tolerant": withdrawals.withdrawal_history_null_tolerant,
    "withdrawal_history_by_metro": withdrawals.withdrawal_history_by_metro,
    "withdrawn_listings_by_week": withdrawals.withdrawn_listings_by_week,
    "withdrawal_report": withdrawals.withdrawal_report,
    "solds_summary": sales.solds_summary,
    "solds_summary_top50": sales.solds_summary_top50,
    "solds_summary_mapped": sales.solds_summary_mapped,
    "sold_monthly_counts": sales.sold_monthly_counts,
    "solds_by_metro": sales.solds_by_metro,
    "listed_on_histogram": sales.listed_on_histogram,
    "pending_on_histogram": sales.pending_on_histogram,
    "sold_date_coverage": sales.sold_date_coverage,
    "sale_to_list_by_state_month": sales.sale_to_list_by_state_month,
    "sold_reload_check": sales.sold_reload_check,
    "estimate_accuracy_by_metro": sales.estimate_accuracy_by_metro,
    "time_to_sale_by_market": sales.time_to_sale_by_market,
    "agent_office_activity": sales.agent_office_activity,
    "sales_summary_report": sales.sales_summary_report,
    "table_counts": quality.table_counts,
    "daily_counts": quality.daily_counts,
    "latest_dates": quality.latest_dates,
    "missing_parcels": quality.missing_parcels,
    "listing_sample": quality.listing_sample,
    "pending_sample": quality.pending_sample,
    "unmapped_zips": quality.unmapped_zips,
    "zips_in_many_metros": quality.zips_in_many_metros,
    "code_format_audit": quality.code_format_audit,
    "null_property_ids_by_week": quality.null_property_ids_by_week,
    "snapshot_gaps": quality.snapshot_gaps,
    "table_schema_report": quality.table_schema_report,
    "top_zips_by_listings": quality.top_zips_by_listings,
    "weekly_market_snapshot": markets.weekly_market_snapshot,
    "days_on_market_by_metro": markets.days_on_market_by_metro,
    "price_per_sqft_by_metro": markets.price_per_sqft_by_metro,
    "state_price_trend": markets.state_price_trend,
    "pending_conversion_by_metro": markets.pending_conversion_by_metro,
    "inventory_age_by_metro": markets.inventory_age_by_metro,
    "price_cut_share_by_metro": markets.price_cut_share_by_metro,
    "agent_office_conversion": markets.agent_office_conversion,
    "repeat_sales_index": sales.repeat_sales_index,
    "rolling_median_sold_price": sales.rolling_median_sold_price,
    "time_until_withdrawal": withdrawals.time_until_withdrawal,
    "months_of_supply": markets.months_of_supply,
    "comparable_sales_value": markets.comparable_sales_value,
    "common_properties": properties.common_properties,
    "common_properties_sold_only": properties.common_properties_sold_only,
    "find_address": properties.find_address,
    "search_addresses": properties.search_addresses,
    "property_timeline": properties.property_timeline,
    "relisted_properties": properties.relisted_properties,
    "listing_outcomes": properties.listing_outcomes,
    "type_changes": properties.type_changes,
    "listing_price_changes": properties.listing_price_changes,
    "new_listings_by_week": properties.new_listings_by_week,
    "weekly_inventory_flow": properties.weekly_inventory_flow,
    "listing_history": properties.listing_history,
    "sale_histories": properties.sale_histories,
    "agent_office_sale_to_list": properties.agent_office_sale_to_list,
    "load_listings_feed": loads.load_listings_feed,
    "load_pendings_feed": loads.load_pendings_feed,
    "load_solds_feed": loads.load_solds_feed,
    "weekly_load": loads.weekly_load,
    "initialize_store": loads.initialize_store,
    "delivery_to_market_report": loads.delivery_to_market_report,
    "feed_rejects": loads.feed_rejects,
    "feed_file_audit": loads.feed_file_audit,
    "feed_records": loads.feed_records,
    "reload_weeks": loads.reload_weeks,
    "repair_property_ids": loads.repair_property_ids,
    "redelivery_impact": loads.redelivery_impact,
    "feed_listing_duplicates": loads.feed_listing_duplicates,
    "delete_snapshot_week": loads.delete_snapshot_week,
    "import_zip_metros": loads.import_zip_metros,
    "assign_display_names": loads.assign_display_names,
    "display_name_match_counts": loads.display_name_match_counts,
    "approx_median_sold_price": approx.approx_median_sold_price,
    "approx_distinct_properties_by_week": approx.approx_distinct_properties_by_week,
    "approx_listing_price_quantiles": approx.approx_listing_price_quantiles,
    "property_identity_resolution": approx.property_identity_resolution,
    "property_register": approx.property_register,
    "sold_price_model": models.sold_price_model,
    "withdrawal_risk_model": models.withdrawal_risk_model,
}
