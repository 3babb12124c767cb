"""Each job with reference SQL must return exactly the SQL's rows."""

import os

import pytest

from shelfline.plans import baskets, customers, inventory, members, orders, planning, series, survey
from shelfline.plans.sql import reference_sql
from shelfline.streaming import answers, store_totals
from tests import oracle

CASES = {
    "member_order_lines": customers.order_rows,
    "web_order_documents": orders.run_web_order_documents,
    "first_external_order": orders.run_first_external_order,
    "store_member_lines": orders.run_store_member_lines,
    "web_member_lines": orders.run_web_member_lines,
    "bundle_explode": orders.run_bundle_explode,
    "voided_sales_audit": orders.run_voided_sales_audit,
    "sales_restatement": orders.run_sales_restatement,
    "rfm_features": customers.run_rfm_features,
    "rfm_seasonal": customers.run_rfm_seasonal,
    "overdue_repeat_buyers": customers.run_overdue_repeat_buyers,
    "repeat_buyer_lines": customers.run_repeat_buyer_lines,
    "repurchase_training_set": customers.run_repurchase_training_set,
    "seasonal_loyalty_weights": customers.run_seasonal_loyalty_weights,
    "year_purchase_counts": customers.run_year_purchase_counts,
    "pack_units_ytd": customers.run_pack_units_ytd,
    "loyalty_points": customers.run_loyalty_points,
    "era_date_normalize": members.run_era_date_normalize,
    "birth_date_audit": members.run_birth_date_audit,
    "birthdate_signs": members.run_birthdate_signs,
    "member_phone_audit": members.run_member_phone_audit,
    "member_dimension_merge": members.run_member_dimension_merge,
    "store_sale_date_gaps": members.run_store_sale_date_gaps,
    "pos_lines_ingest": members.run_pos_lines_ingest,
    "inventory_opening": inventory.run_inventory_opening,
    "inventory_rollforward": inventory.run_inventory_rollforward,
    "purchase_sales_inventory": inventory.run_purchase_sales_inventory,
    "product_affinity": baskets.run_product_affinity,
    "net_store_sales": inventory.run_net_store_sales,
    "realized_sales_upsert": inventory.run_realized_sales_upsert,
    "net_transfers": inventory.run_net_transfers,
    "net_shipments": inventory.run_net_shipments,
    "unit_cost_history": inventory.run_unit_cost_history,
    "unit_cost_current": inventory.run_unit_cost_current,
    "stock_aging": inventory.run_stock_aging,
    "purchase_price_usd": inventory.run_purchase_price_usd,
    "first_combo_sku": planning.run_first_combo_sku,
    "bom_where_used": planning.run_bom_where_used,
    "bom_conversion_rates": planning.run_bom_conversion_rates,
    "bom_total_quantity": planning.run_bom_total_quantity,
    "bom_combo_quantity": planning.run_bom_combo_quantity,
    "bom_component_equivalent": planning.run_bom_component_equivalent,
    "monthly_sales_panel": series.run_monthly_sales_panel,
    "history_check": series.run_history_check,
    "supervised_panel": series.run_supervised_panel,
    "year_weights": series.run_year_weights,
    "impute_negatives": series.run_impute_negatives,
    "series_scale": series.run_series_scale,
    "sliding_sequences": series.run_sliding_sequences,
    "series_tail": series.run_series_tail,
    "planner_forecast": series.run_planner_forecast,
    "feature_drift": series.run_feature_drift,
    "survey_text_clean": survey.run_survey_text_clean,
    "store_daily_totals": store_totals.run_store_daily_totals_stream,
    "clean_answers_stream": answers.run_survey_answers_incremental,
}

SQL_OF = {"clean_answers_stream": "survey_text_clean"}

FOLDERS = ["sf0.01", "odd"]


def register(name, fn):
    CASES[name] = fn


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"{root} absent")
    return root, oracle.duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    root, con = folder
    oracle.assert_same(CASES[name](spark, root), con, reference_sql(SQL_OF.get(name, name)))
