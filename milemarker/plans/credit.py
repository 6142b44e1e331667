"""Jobs that attribute paid orders to marketing touchpoints."""

from pyspark.sql import DataFrame, SparkSession

from milemarker.operators import attribution, journeys, markov
from milemarker.operators.frames import cast_decimals_to_double
from milemarker.sources.warehouse import Warehouse


def attribution_models(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute channel revenue under first-touch, last-touch, linear and position-based models."""
    return cast_decimals_to_double(
        _compute_attribution(Warehouse(spark, warehouse), *attribution.MODELS)
    )


def first_touch_attribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Attribute revenue to the first touchpoint to show which channels generate demand."""
    return cast_decimals_to_double(
        _compute_attribution(Warehouse(spark, warehouse), "first_touch")
    )


def last_touch_attribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Attribute revenue to the last touchpoint to show which channels close sales."""
    return cast_decimals_to_double(
        _compute_attribution(Warehouse(spark, warehouse), "last_touch")
    )


def linear_attribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute channel revenue, weighting all touchpoints in a path equally."""
    return cast_decimals_to_double(
        _compute_attribution(Warehouse(spark, warehouse), "linear")
    )


def position_attribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute channel revenue, giving most of the weight to the first and last touchpoints."""
    return cast_decimals_to_double(
        _compute_attribution(Warehouse(spark, warehouse), "position_based")
    )


def attribution_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare the four attribution models side by side for each channel."""
    attributed_revenue = _compute_attribution(
        Warehouse(spark, warehouse), *attribution.MODELS
    )
    return cast_decimals_to_double(attribution.attribution_matrix(attributed_revenue))


def attribution_lookback(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute campaign and unattributed revenue for 7-day and 30-day lookback windows."""
    tables = Warehouse(spark, warehouse)
    return cast_decimals_to_double(
        attribution.attribution_lookback(tables.orders, tables.touchpoints)
    )


def attribution_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile the touchpoints recorded by the shop with last-touch attribution."""
    tables = Warehouse(spark, warehouse)
    return cast_decimals_to_double(
        journeys.attribution_reconciliation(tables.orders, tables.touchpoints)
    )


def touch_paths(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each paid order's path, one row per touchpoint, for auditing attribution."""
    tables = Warehouse(spark, warehouse)
    return cast_decimals_to_double(
        journeys.touch_paths(tables.orders, tables.touchpoints)
    )


def conversion_paths(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the channel sequences that end in a purchase, with their revenue and duration."""
    tables = Warehouse(spark, warehouse)
    return cast_decimals_to_double(
        journeys.conversion_paths(tables.orders, tables.touchpoints)
    )


def markov_attribution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Attribute credit to each channel by its Markov chain removal effect."""
    tables = Warehouse(spark, warehouse)
    return markov.markov_attribution(tables.orders, tables.touchpoints)


def _compute_attribution(tables: Warehouse, *model_names: str) -> DataFrame:
    models = {name: attribution.MODELS[name] for name in model_names}
    return attribution.attribution_models(tables.orders, tables.touchpoints, models)
