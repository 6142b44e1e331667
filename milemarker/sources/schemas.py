"""Schema definitions for all tables. The first column of each table is its key.

Business dates have day granularity, even in columns named ``*_timestamp``, ``*_time`` or ``*_at``.
Rows in ``touchpoints``, ``app_events`` and ``app_orders`` may be delivered more than once, and
rows that share a key are exact duplicates. Foreign keys are not enforced.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_MONEY = DecimalType(18, 2)


def _columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CONTENT_ITEM = _columns(
    content_id=_TEXT,
    content_type=_TEXT,
    content_intent=_TEXT,
    product_id=_TEXT,
    personalization_eligible=_BOOLEAN,
)

TABLES = {
    "app_users": _columns(
        user_id=_TEXT,
        register_date=_DATE,
        city_tier=_TEXT,
        acquisition_channel=_TEXT,
        lifecycle_stage=_TEXT,
        marketing_consent=_TEXT,
    ),
    "vehicles": _columns(
        vehicle_id=_TEXT,
        user_id=_TEXT,
        model_segment=_TEXT,
        energy_type=_TEXT,
        purchase_date=_DATE,
        has_advanced_driver_assist=_INT,
    ),
    "user_features": _columns(
        user_id=_TEXT,
        trips_30d=_INT,
        app_sessions_30d=_INT,
        remote_commands_30d=_INT,
        driving_score=_DOUBLE,
        energy_efficiency_score=_DOUBLE,
        service_due_days=_INT,
        renewal_due_days=_INT,
        product_affinity_score=_DOUBLE,
        churn_risk_score=_DOUBLE,
    ),
    "experiment_assignments": _columns(
        user_id=_TEXT,
        experiment_id=_TEXT,
        variant=_TEXT,
        assigned_at=_DATE,
    ),
    "products": _columns(
        product_id=_TEXT,
        product_category=_TEXT,
        product_name=_TEXT,
        list_price=_MONEY,
        unit_cost=_MONEY,
        subscription_months=_INT,
        is_bundle=_BOOLEAN,
        lifecycle_stage=_TEXT,
    ),
    "campaigns": _columns(
        campaign_id=_TEXT,
        campaign_name=_TEXT,
        target_stage=_TEXT,
        primary_product_id=_TEXT,
        start_date=_DATE,
        end_date=_DATE,
        primary_channel=_TEXT,
        budget=_MONEY,
        targeting_rule=_TEXT,
        has_holdout=_BOOLEAN,
        content_items=ArrayType(CONTENT_ITEM),
    ),
    "touchpoints": _columns(
        touchpoint_id=_TEXT,
        user_id=_TEXT,
        campaign_id=_TEXT,
        product_id=_TEXT,
        channel=_TEXT,
        touchpoint_time=_DATE,
        touchpoint_rank=_INT,
        touchpoint_status=_TEXT,
        touchpoint_cost=_MONEY,
    ),
    "app_events": _columns(
        event_id=_TEXT,
        user_id=_TEXT,
        vehicle_id=_TEXT,
        event_timestamp=_DATE,
        event_name=_TEXT,
        content_id=_TEXT,
        campaign_id=_TEXT,
        product_id=_TEXT,
        channel=_TEXT,
        touchpoint_id=_TEXT,
        received_at=TimestampNTZType(),
    ),
    "app_orders": _columns(
        order_id=_TEXT,
        user_id=_TEXT,
        vehicle_id=_TEXT,
        product_id=_TEXT,
        campaign_id=_TEXT,
        attributed_touchpoint_id=_TEXT,
        order_timestamp=_DATE,
        order_channel=_TEXT,
        order_status=_TEXT,
        gross_revenue=_MONEY,
        unit_cost=_MONEY,
        gross_margin=_MONEY,
        discount_rate=DecimalType(5, 4),
    ),
    "subscriptions": _columns(
        subscription_id=_TEXT,
        user_id=_TEXT,
        product_id=_TEXT,
        start_date=_DATE,
        expiry_date=_DATE,
        renewal_window=_TEXT,
        subscription_status=_TEXT,
        auto_renew_flag=_INT,
    ),
    "call_center_contacts": _columns(
        contact_id=_TEXT,
        touchpoint_id=_TEXT,
        user_id=_TEXT,
        campaign_id=_TEXT,
        product_id=_TEXT,
        contact_timestamp=_DATE,
        contact_status=_TEXT,
        talk_seconds=_INT,
        agent_tier=_TEXT,
        agent_note=_TEXT,
    ),
    "dealer_leads": _columns(
        lead_id=_TEXT,
        touchpoint_id=_TEXT,
        user_id=_TEXT,
        vehicle_id=_TEXT,
        campaign_id=_TEXT,
        product_id=_TEXT,
        lead_type=_TEXT,
        created_at=_DATE,
        first_contact_at=_DATE,
        sla_hours=_DOUBLE,
        lead_status=_TEXT,
        converted_order_id=_TEXT,
    ),
}

# CSV does not support nested types, so campaign content items are delivered as a separate table.
CONTENT_ITEMS = StructType([StructField("campaign_id", _TEXT), *CONTENT_ITEM])

SOURCE_TABLES = {
    **TABLES,
    "campaigns": StructType(
        [f for f in TABLES["campaigns"] if f.name != "content_items"]
    ),
    "content_items": CONTENT_ITEMS,
}

CHECKS_TABLE = "data_quality_checks"

STORED_TABLES = {
    **TABLES,
    "content_items": CONTENT_ITEMS,
    CHECKS_TABLE: _columns(
        check_name=_TEXT,
        check_status=_TEXT,
        checked_rows=_LONG,
        failed_rows=_LONG,
        fail_rate=_DOUBLE,
    ),
}


def get_key_column(table_name: str) -> str:
    """Return the name of the table's key column."""
    return TABLES[table_name].names[0]
