"""Registry of the named jobs, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.restaurant import integrity as r_integrity
from tablewright.plans.restaurant import lookups as r_lookups
from tablewright.plans.restaurant import schema as r_schema
from tablewright.plans.restaurant import views as r_views
from tablewright.plans.restaurant import changes as r_changes
from tablewright.plans.restaurant import joins as r_joins
from tablewright.plans.restaurant import reports as r_reports
from tablewright.plans.restaurant import outlook as r_outlook
from tablewright.plans.restaurant import sales as r_sales
from tablewright.plans.restaurant import waits as r_waits
from tablewright.plans.shop import dashboard as s_dashboard
from tablewright.plans.video import exports as v_exports
from tablewright.plans.video import ingest as v_ingest
from tablewright.plans.video import cleaning as v_cleaning
from tablewright.plans.video import reports as v_reports
from tablewright.plans.video import features as v_features
from tablewright.plans.video import joins as v_joins
from tablewright.plans.video import sentiment as v_sentiment
from tablewright.streaming import comments as stream_comments
from tablewright.streaming import orders as stream_orders

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "check_primary_key": r_integrity.check_primary_key,
    "check_not_null": r_integrity.check_not_null,
    "check_unique": r_integrity.check_unique,
    "check_foreign_key": r_integrity.check_foreign_key,
    "check_type_bounds": r_integrity.check_type_bounds,
    "check_delete_restrict": r_integrity.check_delete_restrict,
    "restaurant_integrity_report": r_integrity.restaurant_integrity_report,
    "load_restaurant_tables": r_integrity.load_restaurant_tables,
    "menu_above_price": r_lookups.menu_above_price,
    "diners_born_before_year": r_lookups.diners_born_before_year,
    "details_with_ingredient": r_lookups.details_with_ingredient,
    "details_with_any_ingredient": r_lookups.details_with_any_ingredient,
    "menu_sorted_by_category": r_lookups.menu_sorted_by_category,
    "top_priced_products": r_lookups.top_priced_products,
    "main_course_page": r_lookups.main_course_page,
    "staff_pending_orders": r_lookups.staff_pending_orders,
    "orders_not_completed": r_lookups.orders_not_completed,
    "orders_for_products": r_lookups.orders_for_products,
    "diners_name_prefix": r_lookups.diners_name_prefix,
    "menu_price_band": r_lookups.menu_price_band,
    "cancelled_orders": r_lookups.cancelled_orders,
    "orders_before_date": r_lookups.orders_before_date,
    "order_status_report": r_lookups.order_status_report,
    "staff_salary_band": r_lookups.staff_salary_band,
    "create_restaurant_schema": r_schema.create_restaurant_schema,
    "order_summary_view": r_views.order_summary_view,
    "order_totals": r_views.order_totals,
    "order_vs_mean": r_views.order_vs_mean,
    "product_ingredient_lookup": r_views.product_ingredient_lookup,
    "order_verdict_by_function": r_views.order_verdict_by_function,
    "apply_order_updates": r_changes.apply_order_updates,
    "update_staff_by_tax_id": r_changes.update_staff_by_tax_id,
    "complete_orders_before_date": r_changes.complete_orders_before_date,
    "cancel_orders": r_changes.cancel_orders,
    "delete_staff_restricted": r_changes.delete_staff_restricted,
    "backup_orders": r_changes.backup_orders,
    "assign_order_ids": r_changes.assign_order_ids,
    "append_new_orders": r_changes.append_new_orders,
    "order_history": r_changes.order_history,
    "merge_duplicate_diners": r_changes.merge_duplicate_diners,
    "compare_order_versions": r_changes.compare_order_versions,
    "product_ingredients": r_joins.product_ingredients,
    "orders_with_diner": r_joins.orders_with_diner,
    "orders_with_diner_and_staff": r_joins.orders_with_diner_and_staff,
    "order_star_join": r_joins.order_star_join,
    "diner_pending_orders": r_joins.diner_pending_orders,
    "diners_without_orders": r_joins.diners_without_orders,
    "order_line_totals": r_joins.order_line_totals,
    "restaurant_headline_counts": r_reports.restaurant_headline_counts,
    "category_mean_price": r_reports.category_mean_price,
    "supplier_product_counts": r_reports.supplier_product_counts,
    "suppliers_with_several_products": r_reports.suppliers_with_several_products,
    "single_order_diners": r_reports.single_order_diners,
    "orders_per_diner": r_reports.orders_per_diner,
    "diner_spend_summary": r_reports.diner_spend_summary,
    "product_sales_ranking": r_reports.product_sales_ranking,
    "monthly_order_report": r_reports.monthly_order_report,
    "staff_sales_summary": r_reports.staff_sales_summary,
    "menu_price_drift": r_reports.menu_price_drift,
    "diner_retention": r_reports.diner_retention,
    "dish_pair_affinity": r_reports.dish_pair_affinity,
    "order_value_subtotals": r_sales.order_value_subtotals,
    "dish_sales_momentum": r_sales.dish_sales_momentum,
    "ingredient_demand": r_sales.ingredient_demand,
    "forecast_dish_demand": r_outlook.forecast_dish_demand,
    "recommend_dishes": r_outlook.recommend_dishes,
    "staff_parallel_orders": r_waits.staff_parallel_orders,
    "shop_price_histogram": s_dashboard.shop_price_histogram,
    "shop_price_rating_points": s_dashboard.shop_price_rating_points,
    "shop_correlation_matrix": s_dashboard.shop_correlation_matrix,
    "top_brands_by_rating": s_dashboard.top_brands_by_rating,
    "season_shares": s_dashboard.season_shares,
    "shop_sample": s_dashboard.shop_sample,
    "shop_review_trend": s_dashboard.shop_review_trend,
    "shop_dashboard_data": s_dashboard.shop_dashboard_data,
    "video_csv_ingest": v_exports.video_csv_ingest,
    "comment_csv_quarantine": v_exports.comment_csv_quarantine,
    "load_comment_delivery": v_exports.load_comment_delivery,
    "infer_export_types": v_exports.infer_export_types,
    "ingest_video_stats": v_ingest.ingest_video_stats,
    "ingest_video_comments": v_ingest.ingest_video_comments,
    "clean_videos": v_cleaning.clean_videos,
    "clean_video_comments": v_cleaning.clean_video_comments,
    "video_row_validation": v_cleaning.video_row_validation,
    "dedupe_video_comments": v_cleaning.dedupe_video_comments,
    "video_cleaning_audit": v_cleaning.video_cleaning_audit,
    "video_null_profile": v_cleaning.video_null_profile,
    "keyword_counts": v_reports.keyword_counts,
    "keyword_mean_interaction": v_reports.keyword_mean_interaction,
    "keyword_max_interaction": v_reports.keyword_max_interaction,
    "keyword_views_mean_variance": v_reports.keyword_views_mean_variance,
    "keyword_views_int_stats": v_reports.keyword_views_int_stats,
    "keyword_publication_span": v_reports.keyword_publication_span,
    "title_count_vs_distinct": v_reports.title_count_vs_distinct,
    "videos_per_year": v_reports.videos_per_year,
    "videos_per_month": v_reports.videos_per_month,
    "keyword_running_mean_likes": v_reports.keyword_running_mean_likes,
    "keyword_sentiment_summary": v_reports.keyword_sentiment_summary,
    "approx_keyword_view_quantiles": v_reports.approx_keyword_view_quantiles,
    "approx_distinct_videos_per_day": v_reports.approx_distinct_videos_per_day,
    "channel_trending_summary": v_reports.channel_trending_summary,
    "trending_top_videos_per_day": v_reports.trending_top_videos_per_day,
    "trending_tag_summary": v_reports.trending_tag_summary,
    "keyword_index_map": v_features.keyword_index_map,
    "prepare_video_features": v_features.prepare_video_features,
    "train_comment_regression": v_features.train_comment_regression,
    "label_comment_sentiment": v_sentiment.label_comment_sentiment,
    "engagement_join": v_joins.engagement_join,
    "video_comment_pairs": v_joins.video_comment_pairs,
    "video_comment_pairs_copartitioned": v_joins.video_comment_pairs_copartitioned,
    "trending_title_join": v_joins.trending_title_join,
    "comment_trending_context": v_joins.comment_trending_context,
    "comment_ingest_stream": stream_comments.comment_ingest_stream,
    "comment_sentiment_stream": stream_comments.comment_sentiment_stream,
    "comment_volume_watermarked": stream_comments.comment_volume_watermarked,
    "comment_bursts_stream": stream_comments.comment_bursts_stream,
    "order_updates_stream": stream_orders.order_updates_stream,
    "daily_change_counts_stream": stream_orders.daily_change_counts_stream,
    "deleted_orders_stream": stream_orders.deleted_orders_stream,
    "overdue_orders_stream": stream_orders.overdue_orders_stream,
}
