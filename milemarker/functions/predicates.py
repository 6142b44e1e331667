"""Business-rule predicates shared across jobs to keep their definitions consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milemarker.vocabulary import CALL_CENTER, SMS

# Policy thresholds: contact pressure, dealer response time and due dates.
HIGH_PRESSURE_CHANNELS = (CALL_CENTER, SMS)
HIGH_PRESSURE_MIN_RANK = 3
PRESSURED_THRESHOLD = 2
OVER_CONTACTED_THRESHOLD = 3
LEAD_SLA_HOURS = 24
RENEWAL_DUE_DAYS = 60
SERVICE_DUE_DAYS = 45


def is_event(*event_names: str) -> Column:
    """Match events with any of the given names."""
    return F.col("event_name").isin(*event_names)


def arrival_delay_days() -> Column:
    """Return the days from event date to server receipt; negative for future-dated events."""
    return F.datediff(F.to_date("received_at"), "event_timestamp")


def is_paid() -> Column:
    """Match orders that were paid and not refunded."""
    return F.col("order_status") == "paid"


def is_placed() -> Column:
    """Match orders that completed checkout, including those refunded later."""
    return F.col("order_status").isin("paid", "refunded")


def is_delivered(channel: str | None = None) -> Column:
    """Match delivered touchpoints, optionally restricted to one channel."""
    delivered = F.col("touchpoint_status") == "delivered"
    return delivered if channel is None else delivered & (F.col("channel") == channel)


def is_high_pressure() -> Column:
    """Match calls and SMS messages late in a contact plan, regardless of delivery status."""
    is_late_in_plan = F.col("touchpoint_rank") >= HIGH_PRESSURE_MIN_RANK
    return F.col("channel").isin(*HIGH_PRESSURE_CHANNELS) & is_late_in_plan


def is_reached() -> Column:
    """Match calls that the owner answered."""
    return F.col("contact_status") == "reached"


def meets_lead_sla(hours: float = LEAD_SLA_HOURS) -> Column:
    """Match leads that the dealer followed up within the SLA; null if never contacted."""
    return F.col("sla_hours") <= hours


def is_opted_out() -> Column:
    """Match owners who withdrew marketing consent."""
    return F.col("marketing_consent") == "opt_out"


def in_stage(stage: str) -> Column:
    """Match owners in the given lifecycle stage."""
    return F.col("lifecycle_stage") == stage


def is_renewal_due(days: int = RENEWAL_DUE_DAYS) -> Column:
    """Match owners whose renewal is overdue or due within ``days`` days."""
    return F.col("renewal_due_days") <= days


def is_service_due(days: int = SERVICE_DUE_DAYS) -> Column:
    """Match owners whose vehicle service is overdue or due within ``days`` days."""
    return F.col("service_due_days") <= days


def is_plug_in() -> Column:
    """Match plug-in vehicles (EV or PHEV)."""
    return F.col("energy_type").isin("EV", "PHEV")


def has_driver_assist() -> Column:
    """Match vehicles with advanced driver assistance."""
    return F.col("has_advanced_driver_assist") == 1
