"""The declared schemas of the twelve source tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_KEY = LongType()
_DAY = DateType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "shipments": _schema(
        fs_shipments_key=_KEY,
        fs_order_info_key=_KEY,
        fs_customer_billto_key=_KEY,
        fs_customer_shipto_key=_KEY,
        fs_job_key=_KEY,
        fs_product_key=_KEY,
        fs_code_string_key=_KEY,
        fs_shipdate_key=_KEY,
        fs_sales_channel_office_key=_KEY,
        fs_sales_channel_personnel_key=_KEY,
        fs_geography_key=_KEY,
        fs_serial_number=_TEXT,
        fs_model=_TEXT,
        fs_quantity=_INT,
        fs_fact_source=_TEXT,
        fs_equipment=_INT,
        fs_returned=_INT,
        fs_etl_load_date=_TIME,
    ),
    "order_info": _schema(
        doi_order_info_key=_KEY,
        doi_go_number=_TEXT,
        doi_go_line_number=_TEXT,
        doi_sales_order_number=_TEXT,
        doi_sales_order_line_number=_TEXT,
        doi_job_name=_TEXT,
        doi_end_use=_TEXT,
    ),
    "customer_sites": _schema(
        dcb_site_key=_KEY,
        dcb_current_row=_INT,
        dcb_customer_number=_TEXT,
        dcb_address_key=_KEY,
        dcb_customer_name=_TEXT,
        dcb_phone=_TEXT,
        dcb_phone2=_TEXT,
        dcb_email=_TEXT,
        dcb_source_orig=_TEXT,
        dcb_address_line1=_TEXT,
        dcb_address_line2=_TEXT,
        dcb_address_line3=_TEXT,
        dcb_address_line4=_TEXT,
        dcb_postal_code=_TEXT,
        dcb_city=_TEXT,
        dcb_county=_TEXT,
        dcb_state_province_code=_TEXT,
        dcb_country_code=_TEXT,
        dcb_is_primary_billto=_INT,
    ),
    "job_sites": _schema(
        dj_job_key=_KEY,
        dj_current_row=_INT,
        dj_source=_TEXT,
        dj_job_address_line1=_TEXT,
        dj_job_address_line2=_TEXT,
        dj_job_city=_TEXT,
        dj_job_county=_TEXT,
        dj_job_state_province_code=_TEXT,
        dj_job_country_code=_TEXT,
        dj_job_postal_code=_TEXT,
        dj_owner_name=_TEXT,
        dj_owner_contact=_TEXT,
        dj_owner_phone=_TEXT,
        dj_owner_address_line1=_TEXT,
        dj_owner_address_line2=_TEXT,
        dj_owner_city=_TEXT,
        dj_owner_state_province_code=_TEXT,
        dj_owner_postal_code=_TEXT,
        dj_general_contractor_name=_TEXT,
        dj_general_contractor_phone=_TEXT,
        dj_general_contractor_address_line1=_TEXT,
        dj_general_contractor_address_line2=_TEXT,
        dj_general_contractor_city=_TEXT,
        dj_general_contractor_state_province_code=_TEXT,
        dj_general_contractor_postal_code=_TEXT,
    ),
    "equipment": _schema(
        dep_equipment_product_key=_KEY,
        dep_equipment_description=_TEXT,
        dep_equipment_model=_TEXT,
        dep_equipment_product_family=_TEXT,
        dep_equipment_product_line=_TEXT,
        dep_equipment_business_unit=_TEXT,
        dep_equipment_product_class=_TEXT,
        dep_equipment_pcl_description=_TEXT,
        dep_active_date=_DAY,
        dep_inactive_date=_DAY,
    ),
    "lookups": _schema(
        lk_key=_KEY,
        lk_kind=_TEXT,
        lk_code=_TEXT,
        lk_value=_TEXT,
        lk_person_id=_KEY,
    ),
    "live_headers": _schema(
        soh_source_header_id=_KEY,
        soh_order_number=_KEY,
        soh_active_record=_INT,
        soh_cust_po_number=_TEXT,
        soh_rep_po=_TEXT,
        soh_job_number=_TEXT,
        soh_entered_date=_TIME,
    ),
    "live_lines": _schema(
        sol_source_header_id=_KEY,
        sol_line_number=_INT,
        sol_active_record=_INT,
        sol_order_quantity_uom=_TEXT,
        sol_line_tag=_TEXT,
    ),
    "history_headers": _schema(
        soh_header_key=_KEY,
        soh_sales_order_number=_TEXT,
        soh_order_entry_date=_TIME,
        soh_customer_po_number=_TEXT,
        soh_sales_office_po_number=_TEXT,
        soh_job_number=_TEXT,
        soh_sales_office_number=_TEXT,
        soh_sales_office_name=_TEXT,
        soh_salesperson_name=_TEXT,
        soh_orig_system_header_id=_KEY,
        soh_orig_system_cust_id=_KEY,
    ),
    "history_lines": _schema(
        sol_sales_order_number=_TEXT,
        sol_sales_order_line_number=_TEXT,
        sol_tagging=_TEXT,
        sol_unit_of_measure=_TEXT,
        sol_subtype=_TEXT,
    ),
    "channels": _schema(
        dc_key=_KEY,
        dc_id_no=_TEXT,
        dc_parent_id_no=_TEXT,
        dc_con_key=_KEY,
        dc_agent_type=_TEXT,
        dc_co_name=_TEXT,
        dc_location=_TEXT,
        dc_phone=_TEXT,
        dc_co_email=_TEXT,
        dc_co_website=_TEXT,
        dc_co_fax=_TEXT,
        dc_speed_no=_TEXT,
        dc_mail_qty=_INT,
        dc_dist_notes=_TEXT,
        dc_active_flag=_INT,
        dc_reg_office=_TEXT,
        dc_ship_addr1=_TEXT,
        dc_ship_addr2=_TEXT,
        dc_ship_addr3=_TEXT,
        dc_ship_city=_TEXT,
        dc_ship_state=_TEXT,
        dc_ship_zip=_TEXT,
        dc_ship_country=_TEXT,
        dc_region_products=ArrayType(_TEXT),
    ),
    "channel_people": _schema(
        per_id_no=_KEY,
        per_dc_key=_KEY,
        per_first_name=_TEXT,
        per_last_name=_TEXT,
        per_mi=_TEXT,
        per_email=_TEXT,
        per_emp_title=_TEXT,
        per_roletype=_TEXT,
        per_phone=_TEXT,
        per_principal=_INT,
        per_lit_contact=_INT,
        per_active=_INT,
        per_biz_record=_INT,
        per_inactive_date=_TIME,
    ),
}


def find_schema_mismatches(
    expected_schema: StructType, actual_schema: StructType
) -> list[str]:
    """Return a message for each missing column or type mismatch. Extra columns are ignored."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            mismatches.append(f"{field.name} is missing")
        elif actual_type != expected_type:
            mismatches.append(f"{field.name} is {actual_type}, not {expected_type}")
    return mismatches
