"""Every query with a stated answer matches its DuckDB SQL, on a small folder and on a
folder full of NULLs, repeated rows and repeated keys."""

import pytest

from loadlens.plans import audit, baskets, history, inventory, ledger, lists, quality, retail, shoppers, specs
from loadlens.streaming import jobs as streaming

from .sql_compare import assert_same, duck

CASES = [
    (audit.load_audit_job, audit.LOAD_AUDIT_SQL),
    (audit.load_audit_legacy_match_job, audit.LOAD_AUDIT_LEGACY_MATCH_SQL),
    (audit.batch_recount_job, audit.BATCH_RECOUNT_SQL),
    (audit.load_run_summary_job, audit.LOAD_RUN_SUMMARY_SQL),
    (audit.load_monitor_run_job, audit.LOAD_MONITOR_RUN_SQL),
    (audit.audit_backfill_instalments_job, audit.LOAD_AUDIT_SQL),
    (audit.load_audit_parallel_sources_job, audit.LOAD_AUDIT_SQL),
    (audit.fact_count_drift_job, audit.FACT_COUNT_DRIFT_SQL),
    (audit.fact_upsert_counts_job, audit.FACT_UPSERT_COUNTS_SQL),
    (audit.fact_dedup_job, audit.FACT_DEDUP_SQL),
    (audit.fact_table_summary_job, audit.FACT_TABLE_SUMMARY_SQL),
    (history.registry_history_job, history.REGISTRY_HISTORY_SQL),
    (history.batch_growth_job, history.BATCH_GROWTH_SQL),
    (history.replica_current_records_job, history.REPLICA_CURRENT_RECORDS_SQL),
    (history.replica_history_job, history.REPLICA_HISTORY_SQL),
    (history.load_effects_job, history.LOAD_EFFECTS_SQL),
    (history.batch_table_ids_job, history.BATCH_TABLE_IDS_SQL),
    (ledger.load_count_ledger_job, ledger.LOAD_COUNT_LEDGER_SQL),
    (inventory.registry_refresh_job, inventory.REGISTRY_REFRESH_SQL),
    (inventory.registry_rebuild_job, inventory.REGISTRY_REBUILD_SQL),
    (inventory.id_list_intake_job, inventory.ID_LIST_INTAKE_SQL),
    (inventory.eligible_tables_job, inventory.ELIGIBLE_TABLES_SQL),
    (inventory.unregistered_eligible_tables_job, inventory.UNREGISTERED_ELIGIBLE_TABLES_SQL),
    (inventory.registry_id_changes_job, inventory.REGISTRY_ID_CHANGES_SQL),
    (inventory.registry_orphans_job, inventory.REGISTRY_ORPHANS_SQL),
    (quality.shared_batches_job, quality.SHARED_BATCHES_SQL),
    (quality.late_batches_job, quality.LATE_BATCHES_SQL),
    (quality.landed_duplicate_rows_job, quality.LANDED_DUPLICATE_ROWS_SQL),
    (quality.null_batch_keys_job, quality.NULL_BATCH_KEYS_SQL),
    (quality.payload_parse_job, quality.PAYLOAD_PARSE_SQL),
    (quality.load_calendar_gaps_job, quality.LOAD_CALENDAR_GAPS_SQL),
    (quality.stale_tables_job, quality.STALE_TABLES_SQL),
    (quality.archive_contents_job, quality.ARCHIVE_CONTENTS_SQL),
    (quality.load_lag_by_source_job, quality.LOAD_LAG_BY_SOURCE_SQL),
    (quality.daily_load_volume_by_source_job, quality.DAILY_LOAD_VOLUME_BY_SOURCE_SQL),
    (quality.new_rows_by_source_job, quality.NEW_ROWS_BY_SOURCE_SQL),
    (quality.top_files_by_rows_job, quality.TOP_FILES_BY_ROWS_SQL),
    (quality.batch_size_outliers_job, quality.BATCH_SIZE_OUTLIERS_SQL),
    (retail.pc_specs_validation_job, retail.PC_SPECS_VALIDATION_SQL),
    (retail.bought_never_bought_known_job, retail.BOUGHT_NEVER_BOUGHT_KNOWN_SQL),
    (retail.bought_never_bought_normalized_job, retail.BOUGHT_NEVER_BOUGHT_NORMALIZED_SQL),
    (retail.bought_never_bought_by_age_band_job, retail.BOUGHT_NEVER_BOUGHT_BY_AGE_BAND_SQL),
    (retail.product_name_variants_job, retail.PRODUCT_NAME_VARIANTS_SQL),
    (retail.purchases_dedup_job, retail.PURCHASES_DEDUP_SQL),
    (retail.unbeaten_pcs_job, retail.UNBEATEN_PCS_SQL),
    (baskets.planned_items_bought_job, baskets.PLANNED_ITEMS_BOUGHT_SQL),
    (retail.top_products_per_month_job, retail.TOP_PRODUCTS_PER_MONTH_SQL),
    (shoppers.age_parse_job, shoppers.AGE_PARSE_SQL),
    (shoppers.age_band_job, shoppers.AGE_BAND_SQL),
    (shoppers.full_name_job, shoppers.FULL_NAME_SQL),
    (shoppers.name_case_job, shoppers.NAME_CASE_SQL),
    (shoppers.name_locate_job, shoppers.NAME_LOCATE_SQL),
    (shoppers.name_replace_job, shoppers.NAME_REPLACE_SQL),
    (shoppers.customer_id_reverse_job, shoppers.CUSTOMER_ID_REVERSE_SQL),
    (shoppers.palindrome_last_names_job, shoppers.PALINDROME_LAST_NAMES_SQL),
    (lists.list_qty_total_job, lists.LIST_QTY_TOTAL_SQL),
    (lists.list_qty_peak_job, lists.LIST_QTY_PEAK_SQL),
    (lists.list_qty_even_job, lists.LIST_QTY_EVEN_SQL),
    (lists.list_qty_sorted_job, lists.LIST_QTY_SORTED_SQL),
    (lists.list_items_dedup_job, lists.LIST_ITEMS_DEDUP_SQL),
    (lists.list_items_index_slice_job, lists.LIST_ITEMS_INDEX_SLICE_SQL),
    (lists.list_items_set_at_job, lists.LIST_ITEMS_SET_AT_SQL),
    (lists.list_items_grow_job, lists.LIST_ITEMS_GROW_SQL),
    (lists.list_items_shrink_job, lists.LIST_ITEMS_SHRINK_SQL),
    (lists.list_item_position_job, lists.LIST_ITEM_POSITION_SQL),
    (specs.spec_arithmetic_job, specs.SPEC_ARITHMETIC_SQL),
    (specs.spec_floor_div_mod_job, specs.SPEC_FLOOR_DIV_MOD_SQL),
    (specs.spec_power_root_job, specs.SPEC_POWER_ROOT_SQL),
    (specs.spec_min_max_job, specs.SPEC_MIN_MAX_SQL),
    (specs.price_round_half_even_job, specs.PRICE_ROUND_HALF_EVEN_SQL),
    (streaming.load_audit_stream_job, audit.LOAD_AUDIT_SQL),
    (streaming.daily_volume_stream_job, quality.DAILY_LOAD_VOLUME_BY_SOURCE_SQL),
    (streaming.bought_never_bought_stream_job, retail.BOUGHT_NEVER_BOUGHT_KNOWN_SQL),
    (streaming.purchase_counts_stream_job, retail.PURCHASE_COUNTS_STREAM_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        path = data_root.parent / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} folder")
    return str(path)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_query_matches_sql(spark, folder, con, job, sql):
    assert_same(job(spark, folder), con, sql)
