"""CRM products."""

from pyspark.sql import DataFrame

from loadbay.config import RunConfig
from loadbay.operators.tables import project
from loadbay.plans.shipments import get_dimension, recent_shipments
from loadbay.sources.catalog import Sources


def product_rows(
    sources: Sources, config: RunConfig, keys: DataFrame | None = None
) -> DataFrame:
    """Return the products on recently loaded shipments, including spares and returns.

    Args:
        keys: Precomputed ``fs_product_key`` values for those shipments.
    """
    if keys is None:
        keys = recent_shipments(sources, config)
    return project(
        get_dimension(sources, "fs_product_key", keys),
        name="dep_equipment_description",
        product_code="dep_equipment_model",
        product_family="dep_equipment_product_family",
        product_line="dep_equipment_product_line",
        business_unit="dep_equipment_business_unit",
        product_class="dep_equipment_product_class",
        pcl_description="dep_equipment_pcl_description",
        active_date="dep_active_date",
        inactive_date="dep_inactive_date",
        warehouse_id="fs_product_key",
    )
