"""Data quality expectations for the warehouse tables."""

from milemarker import vocabulary
from milemarker.operators.integrity import ForeignKey
from milemarker.sources.schemas import TABLES, get_key_column

UNIQUE_COLUMNS = (
    *((table, get_key_column(table)) for table in TABLES),
    ("vehicles", "user_id"),
)

# Rows that violate these foreign keys are silently dropped from the reports.
ESSENTIAL_KEYS = (
    ForeignKey("app_events", "user_id", "app_users"),
    ForeignKey("touchpoints", "user_id", "app_users"),
    ForeignKey("app_orders", "user_id", "app_users"),
    ForeignKey("app_orders", "attributed_touchpoint_id", "touchpoints"),
)
FOREIGN_KEYS = (
    *ESSENTIAL_KEYS,
    ForeignKey("vehicles", "user_id", "app_users"),
    ForeignKey("subscriptions", "user_id", "app_users"),
    ForeignKey("app_events", "touchpoint_id", "touchpoints"),
    ForeignKey("call_center_contacts", "touchpoint_id", "touchpoints"),
    ForeignKey("dealer_leads", "touchpoint_id", "touchpoints"),
    ForeignKey("app_events", "vehicle_id", "vehicles"),
    ForeignKey("app_orders", "product_id", "products"),
    ForeignKey("subscriptions", "product_id", "products"),
    ForeignKey("touchpoints", "campaign_id", "campaigns"),
    ForeignKey("dealer_leads", "converted_order_id", "app_orders"),
)

ACCEPTED_VALUES = {
    ("app_users", "lifecycle_stage"): vocabulary.LIFECYCLE_STAGES,
    ("app_users", "marketing_consent"): vocabulary.CONSENT_LEVELS,
    ("vehicles", "energy_type"): vocabulary.ENERGY_TYPES,
    ("experiment_assignments", "variant"): vocabulary.VARIANTS,
    ("touchpoints", "channel"): vocabulary.CHANNELS,
    ("touchpoints", "touchpoint_status"): vocabulary.TOUCH_STATUSES,
    ("app_events", "event_name"): vocabulary.EVENT_NAMES,
    ("app_orders", "order_status"): vocabulary.ORDER_STATUSES,
    ("subscriptions", "subscription_status"): vocabulary.SUBSCRIPTION_STATUSES,
    ("call_center_contacts", "contact_status"): vocabulary.CALL_STATUSES,
}

# Markers of confidential text: a document tag, a chassis number, and "internal use only".
FORBIDDEN_TERMS = ("ZQ-INTERNAL", "frame_no=", "内部专用")
# Exports also redact the lowercase document tag and app crash messages.
REDACTED_TERMS = (*FORBIDDEN_TERMS, "zq-internal", "client_error:")
