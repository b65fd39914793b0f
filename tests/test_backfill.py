from dataclasses import replace
from datetime import date

import pytest

from loadbay.config import DEFAULT_RUN
from loadbay.functions.comparison import Comparison
from loadbay.plans.assets import asset_rows, build_unlinked_assets
from loadbay.plans.daily import backfill
from loadbay.sources.scratch import materialize
from tests.costs import incompressible_text, measure_shuffle_bytes
from tests.support import to_multiset, job, make_shipment

RUN_DATES = [date(2024, 6, 11), date(2024, 6, 12)]


def test_backfill_enriches_assets_once_for_overlapping_windows(
    spark, sources_with, target
):
    keys = range(500)
    sources = sources_with(
        shipments=[make_shipment(n, "2024-06-10", customer_shipto_key=n) for n in keys],
        customer_sites=[
            {"dcb_site_key": n, "dcb_address_line4": incompressible_text(n)}
            for n in keys
        ],
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: backfill(sources, DEFAULT_RUN, target, *RUN_DATES)
    )
    assert shuffle_bytes < 1.7 * 500 * 2000


@pytest.mark.parametrize("comparison", Comparison)
def test_shared_assets_match_assets_built_per_date(spark, sources_with, comparison):
    loads = [
        (1, "2024-06-02", 1),
        (1, "2024-06-05", 1),
        (2, "2024-06-02", 2),
        (3, "2024-06-12", 3),
    ]
    sources = sources_with(
        shipments=[
            make_shipment(key, load_date, job_key=job_key)
            for key, load_date, job_key in loads
        ],
        job_sites=[job(1, "elm", current_row=0), job(2, "elm"), job(3, "ELM")],
    )
    config = replace(DEFAULT_RUN, comparison=comparison)
    unlinked_df = materialize(build_unlinked_assets(sources, config, RUN_DATES))
    for run_config in map(config.as_it_ran_on, RUN_DATES):
        actual = to_multiset(asset_rows(sources, run_config, unlinked=unlinked_df))
        assert (
            actual == to_multiset(asset_rows(sources, run_config))
            and actual.total() == 2
        )
