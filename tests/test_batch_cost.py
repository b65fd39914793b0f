"""Check that the rows shuffled for a small batch do not increase when history grows tenfold."""

import pytest

from loadbay import streaming
from loadbay.audits.queries import external_key_audit, folded_key_collisions
from loadbay.config import DEFAULT_RUN
from loadbay.plans.assets import asset_rows, extracted_assets
from loadbay.plans.batch import filter_to_batch
from loadbay.plans.daily import run_daily
from loadbay.plans.orders import enriched_orders, extracted_orders, order_rows
from loadbay.sources.catalog import Sources
from tests.costs import incompressible_text, measure_shuffle_bytes, measure_shuffle_rows
from tests.support import to_multiset, job, line, make_shipment, site, write_tables

SMALL, LARGE = 2000, 20_000
FOREIGN_KEYS = (
    "order_info_key customer_billto_key customer_shipto_key job_key product_key".split()
)


def make_order_history(keys, get_load_date):
    """Build one single-line, single-shipment order per key, each with its own rows in every table."""
    return {
        "shipments": [
            make_shipment(n, get_load_date(n), **dict.fromkeys(FOREIGN_KEYS, n))
            for n in keys
        ],
        "order_info": [line(n, str(n)) for n in keys],
        "customer_sites": [site(n, str(n)) for n in keys],
        "job_sites": [job(n, f'{n} "Main" Street') for n in keys],
        "equipment": [{"dep_equipment_product_key": n} for n in keys],
        "live_headers": [
            {"soh_source_header_id": n, "soh_order_number": n, "soh_active_record": 1}
            for n in keys
        ],
        "live_lines": [
            {
                "sol_source_header_id": n,
                "sol_line_number": 1,
                "sol_line_tag": f"tag {n}",
            }
            | {"sol_active_record": 1, "sol_order_quantity_uom": "EA"}
            for n in keys
        ],
        "history_headers": [
            {"soh_header_key": n, "soh_sales_order_number": str(n)} for n in keys
        ],
        "history_lines": [
            {
                "sol_sales_order_number": str(n),
                "sol_tagging": str(n),
                "sol_unit_of_measure": "EA",
            }
            for n in keys
        ],
    }


@pytest.fixture(scope="module")
def histories(tmp_path_factory):
    """Return small and large source folders that contain the same single recent shipment."""

    def get_load_date(key):
        return "2024-01-01" if key else "2024-06-25"

    datasets = (
        make_order_history(range(size), get_load_date) for size in (SMALL, LARGE)
    )
    return [
        write_tables(tmp_path_factory.mktemp("history"), tables) for tables in datasets
    ]


@pytest.mark.parametrize(
    "plan",
    [extracted_orders, enriched_orders, order_rows, extracted_assets, asset_rows],
)
def test_plan_shuffles_only_batch_rows(spark, histories, plan):
    def count_shuffled_rows(folder):
        sources = Sources.from_folder(spark, folder)
        return measure_shuffle_rows(
            spark, lambda: plan(sources, DEFAULT_RUN).collect()[0]
        )

    small_count, large_count = map(count_shuffled_rows, histories)
    # Adaptive query execution makes the count vary by a few rows from run to run.
    assert 0 < small_count < 100 and large_count < small_count + 10


def test_daily_run_shuffles_only_batch_rows(spark, histories, target):
    sources = Sources.from_folder(spark, histories[1])
    assert (
        0
        < measure_shuffle_rows(spark, lambda: run_daily(sources, DEFAULT_RUN, target))
        < 200
    )


@pytest.mark.parametrize(
    "job_type",
    [
        streaming.OrderRefresh,
        streaming.AssetEnrich,
        streaming.AccountUpsert,
        streaming.HeaderUpsert,
    ],
)
def test_small_batch_after_large_batch_does_not_shuffle_dimensions_or_state(
    spark, histories, sources_with, target, job_type
):
    streaming_job = job_type(
        Sources.from_folder(spark, histories[1]), DEFAULT_RUN, target
    )
    table = job_type.arriving_table

    def process_batch(keys):
        batch_df = sources_with(
            **{table: make_order_history(keys, lambda _: "2024-06-25")[table]}
        )[table]
        streaming_job.apply(streaming_job.select(batch_df))

    process_batch(range(1, 5000))
    assert 0 < measure_shuffle_rows(spark, lambda: process_batch([0, 4999, 7000])) < 200
    assert streaming_job.read().count() == 5001


@pytest.mark.parametrize("audit", [external_key_audit, folded_key_collisions])
def test_key_audit_does_not_read_order_line_tables(
    spark, empty_dir, monkeypatch, audit
):
    tables_read = set()

    def read_table(name):
        tables_read.add(name)
        return spark.read.parquet(f"{empty_dir}/{name}.parquet")

    monkeypatch.setattr(Sources, "from_folder", lambda *_: Sources(spark, read_table))
    audit(spark, empty_dir).collect()
    assert "shipments" in tables_read and not tables_read & {
        "live_lines",
        "history_lines",
    }


def test_filter_to_batch_avoids_source_shuffle_when_too_large_to_broadcast(
    spark, sources_with
):
    keys = [int(incompressible_text(n, 14), 16) for n in range(4000)]
    sources = sources_with(
        shipments=[make_shipment(key, job_key=key) for key in keys[:3000]],
        job_sites=[job(key, incompressible_text(key)) for key in keys],
    )

    def filter_jobs():
        jobs_df = filter_to_batch(sources, DEFAULT_RUN, ["job_sites"])["job_sites"]
        assert to_multiset(jobs_df, "dj_job_key") == to_multiset(zip(keys[:3000]))

    assert measure_shuffle_bytes(spark, filter_jobs) < 0.1 * 4000 * 2000


def test_order_parties_are_shuffled_once_and_duplicate_jobs_add_no_rows(
    spark, sources_with
):
    keys = range(1000)
    jobs = [job(n, str(n), owner_name=incompressible_text(n)) for n in keys]
    sources = sources_with(
        shipments=[make_shipment(n, order_info_key=n, job_key=n) for n in keys],
        order_info=[line(n, str(n)) for n in keys],
        job_sites=[*jobs, jobs[0], job(1, "1", owner_name="other")],
    )

    def build_orders():
        orders = to_multiset(
            order_rows(sources, DEFAULT_RUN), "so_number", "owner_name"
        )
        assert orders == to_multiset(
            [*((str(n), incompressible_text(n)) for n in keys), ("1", "other")]
        )

    assert measure_shuffle_bytes(spark, build_orders) < 1.6 * 1000 * 2000
