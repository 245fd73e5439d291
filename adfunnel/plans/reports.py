"""Report jobs over the whole log: quality, funnel, audience and account views.

Each job reads the input tables from `tables_dir` and returns a lazily planned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.identity import age_band
from adfunnel.operators import (accounts, attribution, audience, audience_release, detail, exposure_context, funnel, quality,
                                reach_plan, removal_credit)
from adfunnel.schema import DAY
from adfunnel.sources.days import optional_range
from adfunnel.sources.inputs import read_session_log, read_users


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_session_log(spark, tables_dir)


def _customers(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    return detail.dw_customer(_log(spark, tables_dir), as_of_year)


def _registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detail.dw_register(_log(spark, tables_dir))


# ---------------------------------------------------------------- quality
def funnel_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, devices and sessions per day and raw stage text."""
    return funnel.funnel_stage_counts(_log(spark, tables_dir))


def stage_code_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a missing or unknown stage code, per day and raw value."""
    return quality.stage_code_validation(_log(spark, tables_dir))


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent rows per day: rows, distinct rows, surplus copies."""
    return quality.duplicate_events(_log(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landing day and days of lag behind the event's UTC date."""
    return quality.late_arrivals(_log(spark, tables_dir))


def invalid_idcard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows per day by identity-card shape."""
    return quality.invalid_idcard_report(_log(spark, tables_dir))


def device_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices with more than one device type on the same day."""
    return quality.device_type_conflicts(_log(spark, tables_dir))


def register_unmatched_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations whose account id is missing or unknown."""
    return quality.register_unmatched_accounts(_registrations(spark, tables_dir), read_users(spark, tables_dir))


def accounts_without_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that no registration names."""
    return quality.accounts_without_registration(read_users(spark, tables_dir), _registrations(spark, tables_dir))


def users_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account: earliest creation time and number of copies."""
    return quality.users_clean(read_users(spark, tables_dir))


# ----------------------------------------------------------------- funnel
def session_funnel_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deepest valid stage, first day, distinct stages and rows of every session."""
    return funnel.session_funnel_depth(_log(spark, tables_dir))


def funnel_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily session funnel and step rates per source and channel."""
    return funnel.funnel_conversion_rates(_log(spark, tables_dir))


def click_through_by_segment(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Session click-through per source, age band and gender of the session's own 01 rows."""
    log = _log(spark, tables_dir)
    segments = detail.dw_customer(log, as_of_year).select(
        "release_session", "sources", age_band("age").alias("age_range"), "gender")
    return funnel.click_through_by_segment(log, segments)


def session_time_to_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from first exposure to first click of each session."""
    return funnel.session_time_to_click(_log(spark, tables_dir))


def device_stage_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-ordered valid stage codes per device and day."""
    return funnel.device_stage_sequence(_log(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landing day, UTC hour and valid stage."""
    return funnel.hourly_traffic(_log(spark, tables_dir))


# --------------------------------------------------------------- audience
def hot_device_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten devices with the most rows, with their share."""
    return audience.hot_device_report(_log(spark, tables_dir), 10)


def top_sources_by_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's three source and channel pairs with the largest targeted reach."""
    return audience.top_sources_by_reach(_customers(spark, tables_dir), 3)


def exposure_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per day by number of exposures."""
    return audience.exposure_frequency_histogram(detail.dw_exposure(_log(spark, tables_dir)))


def ad_targeting_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices and target rows per ad and day."""
    return audience.ad_targeting_reach(_customers(spark, tables_dir))


def creative_model_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows and devices per creative and targeting model version, per day."""
    return audience.creative_model_breakdown(_customers(spark, tables_dir))


def area_demographics(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Targeted devices and rows by area, age band and gender over all days."""
    return audience.area_demographics(detail.customer_profile(_customers(spark, tables_dir, as_of_year)))


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows and devices per one-degree grid cell."""
    return audience.geo_grid_density(_customers(spark, tables_dir))


def multi_day_reach(spark: SparkSession, tables_dir: str, begin: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Distinct targeted devices over a day range per source, channel and device type."""
    log = read_session_log(spark, tables_dir, optional_range(begin, end))
    return audience.multi_day_reach(detail.stage_rows(log, "01"))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts of first-targeted devices and their day-1 and day-7 returns."""
    log = _log(spark, tables_dir)
    last_day = log.agg(F.max(DAY)).first()[0]
    return audience.device_retention(detail.stage_rows(log, "01"), last_day)


# --------------------------------------------------------------- accounts
def registration_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from first registration to recorded account creation, per matched account."""
    return accounts.registration_latency(_registrations(spark, tables_dir), read_users(spark, tables_dir))


def new_users_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts counted once, on the first day a registration names them."""
    return accounts.new_users_first_seen(_registrations(spark, tables_dir), read_users(spark, tables_dir))


def device_account_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that registered two or more distinct accounts."""
    return accounts.device_account_links(_registrations(spark, tables_dir))


# ------------------------------------------------------------ attribution
def session_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per ad and day whose click was followed by a registration."""
    return attribution.session_attribution(_log(spark, tables_dir))


def registration_touch_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations credited to the device's exposures and clicks of the seven days before."""
    return attribution.registration_touch_credit(_log(spark, tables_dir))


def media_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend on won bids by source and channel, with cost per click and registration."""
    return attribution.media_cost_report(_log(spark, tables_dir))


def placement_reach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placements in the order in which each next one adds the most devices not yet reached."""
    return reach_plan.placement_reach_plan(detail.dw_exposure(_log(spark, tables_dir)))


def exposure_customer_state(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Every exposure with the one customer state that held at its time."""
    return exposure_context.exposure_customer_state(_log(spark, tables_dir), as_of_year)


def exposure_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exposure with the recent history of its device and placement, for training click models."""
    return exposure_context.exposure_history_features(_log(spark, tables_dir))


def frequency_cap_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, reach and clicks that each placement would keep if devices saw five exposures in seven days at most."""
    return exposure_context.frequency_cap_replay(_log(spark, tables_dir))


def placement_removal_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations credited to placements by how many would be lost without them."""
    return removal_credit.placement_removal_credit(_log(spark, tables_dir))


def audience_safe_release(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Audience groups to hand to partners, each with ten devices or more."""
    return audience_release.audience_safe_release(detail.customer_profile(_customers(spark, tables_dir, as_of_year)))
