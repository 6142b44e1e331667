"""Audience selection, offer targeting and frequency capping jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.models import propensity
from milemarker.operators import audiences, contact_policy, targeting
from milemarker.operators.audiences import AUDIENCE_SIZE, RENEWAL_AUDIENCE_KEY
from milemarker.operators.experiments import conversion_label
from milemarker.operators.facts import attach
from milemarker.operators.frames import cast_decimals_to_double
from milemarker.plans import owners
from milemarker.sources.exports import export_csv, read_csv
from milemarker.sources.keyed_table import KeyedTable
from milemarker.sources.storage import new_scratch_path, join_path, materialize
from milemarker.sources.warehouse import Warehouse

AUDIENCE_EXPORT = "high_value_audience"

# Seed a new renewal audience as of this many days ago, so that its first merge produces changes.
RENEWAL_BASELINE_DAYS = 30


def recommend_offers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recommend a product and channel per owner from the upstream affinity score, with a reason."""
    return _affinity_offers(spark, warehouse).select(
        "user_id",
        "score",
        "recommended_product_id",
        "recommended_channel",
        "reason_code",
    )


def margin_routed_contacts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Identify the owners whose expected margin justifies a call or a dealer lead."""
    tables = Warehouse(spark, warehouse)
    offers = conversion_label(_affinity_offers(spark, warehouse), tables.orders)
    return targeting.margin_routed_contacts(offers, tables.products)


def target_campaigns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign a lifecycle campaign, product and creative to each owner."""
    profile = owners.user_profile(spark, warehouse)
    return targeting.target_campaigns(profile, Warehouse(spark, warehouse).campaigns)


def contact_plan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each owner's planned contacts and their cost, based on experiment arm."""
    targets = target_campaigns(spark, warehouse)
    return cast_decimals_to_double(
        targeting.contact_plan(targets, Warehouse(spark, warehouse).campaigns)
    )


def suppress_audience(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply the suppression rules and return the contactable owners."""
    tables = Warehouse(spark, warehouse)
    candidates = tables.users.select("user_id", "marketing_consent")
    return contact_policy.suppress_audience(
        candidates, tables.events, tables.touchpoints
    )


def apply_frequency_cap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Identify past contacts that a cap of three per rolling seven days would have blocked."""
    return contact_policy.apply_frequency_cap(Warehouse(spark, warehouse).touchpoints)


def export_high_value_audience(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    size: int = AUDIENCE_SIZE,
    *,
    model_input: DataFrame | None = None,
) -> DataFrame:
    """Export the owners with the highest purchase scores, without applying suppression rules.

    Pass the warehouse's precomputed ``model_features`` as ``model_input`` to reuse them.
    """
    audience = audiences.high_value_audience(
        _score_owners(spark, warehouse, model_input), size
    )
    return _export_audience(audience, output, AUDIENCE_EXPORT)


def guarded_audience(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    size: int = AUDIENCE_SIZE,
) -> DataFrame:
    """Export the highest-scoring owners after applying the suppression rules."""
    tables = Warehouse(spark, warehouse)
    contactable_owners = contact_policy.suppress_audience(
        _score_owners(spark, warehouse), tables.events, tables.touchpoints
    )
    return _export_audience(
        audiences.high_value_audience(contactable_owners, size),
        output,
        "guarded_audience",
    )


def campaign_send_lists(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Export per-channel send lists within budget and return each owner's send decision.

    The decision gives the reason for any owner who is excluded.
    """
    campaigns = Warehouse(spark, warehouse).campaigns
    targets = materialize(target_campaigns(spark, warehouse))
    planned_contacts = targeting.contact_plan(targets, campaigns)
    scored_targets = targets.join(
        _score_owners(spark, warehouse).select("user_id", "score"), "user_id"
    )
    decisions = materialize(
        audiences.send_decisions(
            scored_targets,
            planned_contacts,
            suppress_audience(spark, warehouse),
            campaigns,
        )
    )
    approved_contacts = planned_contacts.join(
        decisions.filter("decision = 'send'"), "user_id", "left_semi"
    )
    path = export_csv(
        approved_contacts,
        output or new_scratch_path(spark, "lists"),
        "send_lists",
        ["channel"],
    )
    exported_counts = (
        read_csv(spark, path, approved_contacts.schema).groupBy("user_id").count()
    )
    decisions_with_counts = attach(decisions, exported_counts).fillna(0, ["count"])
    return cast_decimals_to_double(
        decisions_with_counts.withColumnRenamed("count", "listed_contacts")
    )


def renewal_audience_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the renewal-reminder audience table in the ``output`` directory."""
    schema = "user_id string, product_id string, expiry_date date"
    return KeyedTable(
        spark, join_path(output, "renewal_audience"), schema, RENEWAL_AUDIENCE_KEY
    )


def renewal_audience_merge(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Merge the renewal audience as of the latest billing date into its table; return the diff."""
    tables = Warehouse(spark, warehouse)
    latest_billing_date = F.lit(
        tables.subscriptions.agg(F.max("start_date")).first()[0]
    ).cast("date")

    def build_audience(days_ago: int) -> DataFrame:
        as_of = F.date_sub(latest_billing_date, days_ago)
        return audiences.renewal_audience(
            tables.subscriptions, tables.users, tables.events, as_of
        )

    audience_table = renewal_audience_table(
        spark, output or new_scratch_path(spark, "renewals")
    )
    if not audience_table.has_been_written():
        audience_table.merge(build_audience(RENEWAL_BASELINE_DAYS))
    changes = materialize(
        audiences.audience_changes(audience_table.read(), build_audience(0))
    )
    action = F.col("action")
    merge_source = changes.filter(action != "keep").withColumnRenamed(
        "new_expiry_date", "expiry_date"
    )
    audience_table.merge(merge_source, delete_when=action == "delete")
    return changes


def _affinity_offers(spark: SparkSession, warehouse: str) -> DataFrame:
    profile = owners.user_profile(spark, warehouse)
    return targeting.recommend_offers(
        profile.withColumn("score", F.col("product_affinity_score"))
    )


def _score_owners(
    spark: SparkSession, warehouse: str, model_input: DataFrame | None = None
) -> DataFrame:
    if model_input is None:
        model_input = materialize(owners.model_features(spark, warehouse))
    _, scored_df = propensity.fit_and_score(model_input)
    return scored_df


def _export_audience(audience: DataFrame, output: str | None, name: str) -> DataFrame:
    materialized_audience = materialize(audience)
    export_csv(
        materialized_audience,
        output or new_scratch_path(audience.sparkSession, "audience"),
        name,
    )
    return materialized_audience
