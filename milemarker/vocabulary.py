"""Documented values of the categorical columns. Stored values are always compared exactly."""

# app_events.event_name
LOGIN = "app_login"
FEATURE_USE = "feature_use"
EXPOSURE = "content_exposure"
CLICK = "content_click"
INTENT = "purchase_intent"
ORDER_CREATE = "order_create"
UNSUBSCRIBE = "push_unsubscribe"
EVENT_NAMES = (LOGIN, FEATURE_USE, EXPOSURE, CLICK, INTENT, ORDER_CREATE, UNSUBSCRIBE)

# Events that count a user as active, and the subset that indicates actual service usage.
ACTIVE_EVENTS = (LOGIN, FEATURE_USE, CLICK, INTENT, ORDER_CREATE)
SERVICE_EVENTS = (FEATURE_USE, INTENT, ORDER_CREATE)

# touchpoints.channel
APP_CARD = "app_card"
PUSH = "push"
SMS = "sms"
CALL_CENTER = "call_center"
DEALER_LEAD = "dealer_lead"
ORGANIC = "organic"
CHANNELS = (APP_CARD, PUSH, SMS, CALL_CENTER, DEALER_LEAD, ORGANIC)

# experiment_assignments.variant
CONTROL = "control"
TREATMENT = "treatment"
HOLDOUT = "holdout"
VARIANTS = (CONTROL, TREATMENT, HOLDOUT)

# Other categorical columns.
LIFECYCLE_STAGES = (
    "new_owner",
    "active_owner",
    "renewal_due",
    "dormant",
    "service_due",
)
CONSENT_LEVELS = ("opt_in", "limited", "opt_out")
ENERGY_TYPES = ("EV", "PHEV", "ICE", "HEV")
TOUCH_STATUSES = ("delivered", "failed")
ORDER_STATUSES = ("paid", "refunded")
SUBSCRIPTION_STATUSES = ("active", "expired")
CALL_STATUSES = ("reached", "no_answer", "invalid_window")
