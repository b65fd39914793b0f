"""Distributor accounts, addresses and contacts, staged as a full snapshot on every run."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.codes import decode, flag_label
from loadbay.functions.comparison import EXACT, Comparison
from loadbay.functions.keys import (
    LINKED_ID_WIDTH,
    MAIL_TO_PREFIX,
    concat_key,
    ship_address_key,
)
from loadbay.functions.text import to_text
from loadbay.operators.aggregates import attach_list, distinct_rows
from loadbay.operators.filters import split_hierarchy
from loadbay.operators.joins import join_on, lookup
from loadbay.operators.tables import expand_rows, project
from loadbay.plans.shipments import get_lookup_dimension
from loadbay.sources.catalog import Sources

_ACCOUNT_COLUMNS = (
    "dc_co_name",
    "dc_agent_type",
    "dc_id_no",
    "dc_parent_id_no",
    "dc_location",
    "dc_phone",
    "dc_co_email",
    "dc_co_website",
    "dc_co_fax",
    "dc_speed_no",
    "dc_mail_qty",
    "con_name",
    "dc_dist_notes",
    "dc_active_flag",
    "dc_reg_office",
    "record_type_id",
    "products",
)
_ADDRESS_FIELDS = {
    "address_line_1": "dc_ship_addr1",
    "address_line_2": "dc_ship_addr2",
    "address_line_3": "dc_ship_addr3",
    "address_city": "dc_ship_city",
    "address_state_province": "dc_ship_state",
    "address_postal_code": "dc_ship_zip",
    "address_country": "dc_ship_country",
}


def filter_channels_by_type(
    sources: Sources, config: RunConfig, agent_types: Iterable[str]
) -> DataFrame:
    """Return channels with the given agent types, including inactive channels."""
    return sources["channels"].filter(
        config.comparison.is_in("dc_agent_type", agent_types)
    )


def continents(sources: Sources, comparison: Comparison = EXACT) -> DataFrame:
    """Return a lookup table mapping a channel's continent key to ``con_name``."""
    continent_lookup = get_lookup_dimension(sources, "continent", comparison)
    return project(continent_lookup, dc_con_key="lk_key", con_name="lk_value")


def channel_products(sources: Sources, config: RunConfig) -> DataFrame:
    """Return the catalog product for each channel's distribution regions, keeping duplicates."""
    regions = project(
        sources["channels"], dr_dc_key="dc_key", code=F.explode("dc_region_products")
    )
    catalog = get_lookup_dimension(sources, "catalog", config.comparison)
    catalog = project(catalog, code="lk_code", pro_desc="lk_value")
    region_products = join_on(regions, catalog, "code", compare=config.comparison)
    return region_products.select("pro_desc", "dr_dc_key")


def channel_accounts(sources: Sources, config: RunConfig) -> DataFrame:
    """Build root and child distributor CRM accounts with type label, continent and products."""
    comparison = config.comparison
    channels = filter_channels_by_type(sources, config, config.account_agent_types)
    products = channel_products(sources.with_tables(channels=channels), config)
    products = project(products, dc_key="dr_dc_key", products="pro_desc")

    accounts = split_hierarchy(channels, "dc_id_no", "dc_parent_id_no", comparison)
    accounts = lookup(accounts, continents(sources, comparison), "dc_con_key")
    accounts = attach_list(
        accounts, products, "dc_key", "products", config.list_separator, comparison
    )
    type_columns = {
        "dc_agent_type": decode(
            "dc_agent_type", config.account_agent_types, compare=comparison
        ),
        "record_type_id": F.lit(config.account_record_type),
    }
    return distinct_rows(
        accounts.withColumns(type_columns).select(*_ACCOUNT_COLUMNS), comparison
    )


def channel_root_accounts(sources: Sources, config: RunConfig) -> DataFrame:
    """Build accounts for root (self-referencing) distributors, which the CRM loads first."""
    comparison_key = config.comparison.key
    root_channels = sources["channels"].filter(
        comparison_key("dc_parent_id_no") == comparison_key("dc_id_no")
    )
    return channel_accounts(sources.with_tables(channels=root_channels), config)


def channel_addresses(sources: Sources, config: RunConfig) -> DataFrame:
    """Build a ship-to and a mail-to row per distributor, both from its shipping address."""
    first_line, *optional_parts = _ADDRESS_FIELDS
    ship_to_key = ship_address_key(first_line, optional_parts, "dc_id_no")
    mail_to_key = concat_key("dc_id_no", prefix=MAIL_TO_PREFIX)
    address_roles = [
        {"warehouse_id": ship_to_key, "ship_to": F.lit(1), "mail_to": F.lit(0)},
        {"warehouse_id": mail_to_key, "ship_to": F.lit(0), "mail_to": F.lit(1)},
    ]
    channels = filter_channels_by_type(sources, config, config.account_agent_types)
    shipping_addresses = project(
        channels, "dc_id_no", "dc_active_flag", channel_id="dc_id_no", **_ADDRESS_FIELDS
    )
    addresses = expand_rows(
        shipping_addresses, address_roles, keep=shipping_addresses.columns
    ).select(
        "dc_id_no",
        "channel_id",
        "warehouse_id",
        *_ADDRESS_FIELDS,
        "ship_to",
        "mail_to",
        "dc_active_flag",
    )
    return distinct_rows(addresses, config.comparison)


def channel_contacts(sources: Sources, config: RunConfig) -> DataFrame:
    """Build contacts keyed by person and channel. Inactive contacts are kept and flagged."""
    channels = filter_channels_by_type(sources, config, config.contact_agent_types)
    people = join_on(
        sources["channel_people"],
        channels.select("dc_key", "dc_id_no"),
        {"per_dc_key": "dc_key"},
    )
    contact_key = concat_key(
        "per_id_no", to_text("dc_id_no", LINKED_ID_WIDTH), separator="-"
    )
    contacts = people.select(
        contact_key.alias("warehouse_id"),
        "per_first_name",
        "per_last_name",
        "per_mi",
        "per_email",
        "per_emp_title",
        "per_roletype",
        "per_phone",
        "per_principal",
        "per_lit_contact",
        flag_label("per_active", "No", "Yes").alias("per_active"),
        flag_label("per_active", "Inactive", "Active").alias("status"),
        "per_biz_record",
        "per_inactive_date",
        "per_id_no",
        "dc_id_no",
        F.lit(config.contact_record_type).alias("record_type_id"),
    )
    return distinct_rows(contacts, config.comparison)
