"""Each query with plain SQL returns exactly what the SQL returns (sf0.01)."""

import os

import pytest

from tallyhouse.plans import delivery_jobs, document_jobs, jobs, merge_jobs
from tallyhouse.plans.plain_sql import ORACLES
from tests.helpers import bag, duck_rows

JOBS = {
    "courier_ledger": jobs.courier_ledger,
    "tiered_payout": delivery_jobs.tiered_payout,
    "exact_average": delivery_jobs.exact_average,
    "distinct_count": delivery_jobs.distinct_count,
    "stg_order_orders": jobs.stg_order_orders,
    "stg_order_users": jobs.stg_order_users,
    "stg_order_restaurants": jobs.stg_order_restaurants,
    "dim_users": jobs.dim_users,
    "dim_timestamps": jobs.dim_timestamps,
    "money_math": document_jobs.money_math,
    "explode_json_records": document_jobs.explode_json_records,
    "filter_rows": document_jobs.filter_rows,
    "high_water_mark": document_jobs.high_water_mark,
    "first_n_by_cursor": document_jobs.first_n_by_cursor,
    "extract_by_id": merge_jobs.extract_by_id,
    "extract_by_timestamp": document_jobs.extract_by_timestamp,
    "incremental_window": document_jobs.incremental_window,
    "new_rows_only": document_jobs.new_rows_only,
    "composite_left_join": merge_jobs.composite_left_join,
    "upsert": merge_jobs.upsert,
    "scd1_merge": merge_jobs.scd1_merge,
    "distinct_values": document_jobs.distinct_values,
    "changed_rows": document_jobs.changed_rows,
    "snapshot_merge": merge_jobs.snapshot_merge,
    "lookup_dimension": delivery_jobs.lookup_dimension,
    "grouped_totals": document_jobs.grouped_totals,
    "calendar_parts": delivery_jobs.calendar_parts,
    "assign_surrogate_keys": delivery_jobs.assign_surrogate_keys,
    "dim_couriers": jobs.dim_couriers,
    "fact_delivery": jobs.fact_delivery,
    "advance_watermark": merge_jobs.advance_watermark,
}


def test_every_statement_has_a_job():
    assert set(ORACLES) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_sql(spark, data_root, folder, name):
    sf01 = os.path.join(data_root, folder)
    got = JOBS[name](spark, sf01)
    expected = duck_rows(sf01, ORACLES[name])
    got_bag = bag(got.collect())
    want_bag = bag(expected)
    missing = want_bag - got_bag
    extra = got_bag - want_bag
    assert not missing and not extra, f"{name}: missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
