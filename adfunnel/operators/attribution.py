"""Which ads, placements and bids led to clicks and registrations, and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.payload import payload_columns
from adfunnel.schema import (DAY, STAGE_BID, STAGE_CLICK, STAGE_CUSTOMER, STAGE_EXPOSURE, STAGE_REGISTER)

#: How long before a registration an exposure or click still counts, in milliseconds (seven days).
TOUCH_SPAN_MS = 7 * 24 * 3600 * 1000


def session_attribution(log: DataFrame) -> DataFrame:
    """Per ad and day, sessions whose first click was followed by a registration in the same session.

    The day is that of the first click. A session counts once for each ad that its target-customer
    rows name; re-sent rows change nothing.
    """
    stage = F.col("release_status")
    rows = log.where(F.col("release_session").isNotNull())
    outcomes = (rows.where(stage.isin(STAGE_CLICK, STAGE_REGISTER) & F.col("ct").isNotNull())
                .groupBy("release_session")
                .agg(F.min(F.when(stage == STAGE_CLICK, F.struct("ct", DAY))).alias("click"),
                     F.max(F.when(stage == STAGE_REGISTER, F.col("ct"))).alias("registered"))
                .where(F.col("registered") > F.col("click.ct"))
                .select("release_session", F.col(f"click.{DAY}").alias(DAY)))
    ads = (payload_columns(rows.where(stage == STAGE_CUSTOMER).select("release_session", "exts"), ["aid"])
           .where(F.col("aid").isNotNull()).select("release_session", "aid").distinct())
    return outcomes.join(ads, "release_session").groupBy("aid", DAY).agg(F.count(F.lit(1)).alias("sessions"))


def registration_touch_credit(log: DataFrame) -> DataFrame:
    """Credit for registrations, split evenly over the device's exposures and clicks of the seven days before.

    Touches of any session count, by their source and channel; the day is that of the registration.
    Re-sent rows count once. Empty and all-zero devices stand for many people and are left out.
    """
    rows = log.where(F.col("ct").isNotNull() & F.col("device_num").isNotNull() & ~F.col("device_num").rlike(r"^0*\z")
                     & F.col("release_status").isin(STAGE_EXPOSURE, STAGE_CLICK, STAGE_REGISTER))
    # Equal rows have equal digests; NULL columns are absent from the text, so they differ from ''.
    rows = (rows.select("device_num", "release_status", "sources", "channels", "ct", DAY,
                        F.sha2(F.to_json(F.struct(*log.columns)), 256).alias("event"))
            .dropDuplicates(["device_num", "event"]))
    span = F.floor(F.col("ct") / TOUCH_SPAN_MS)
    is_registration = F.col("release_status") == STAGE_REGISTER
    # A touch lies in the span of its registration or in the one before.
    registrations = rows.where(is_registration).select(
        "device_num", F.explode(F.array(span, span - 1)).alias("span"), F.col("event").alias("registration"),
        F.col("ct").alias("registered"), DAY)
    touches = rows.where(~is_registration).select("device_num", span.alias("span"), "sources", "channels", "ct")
    before = F.col("registered") - F.col("ct")
    shares = (registrations.join(touches, ["device_num", "span"]).where(before.between(1, TOUCH_SPAN_MS))
              .groupBy("registration", DAY, "sources", "channels").agg(F.count(F.lit(1)).alias("touches")))
    totals = shares.groupBy("registration").agg(F.sum("touches").alias("all_touches"))
    return (shares.join(totals, "registration").groupBy(DAY, "sources", "channels")
            .agg(F.sum(F.col("touches") / F.col("all_touches")).alias("credit"),
                 F.count(F.lit(1)).alias("registrations")))


def media_cost_report(log: DataFrame) -> DataFrame:
    """Bids, won bids, their spend and its cost per click and registration, by day, source and channel.

    A bid is won when its session was also exposed. Prices that are no plain decimal numbers add
    nothing to the spend. Re-sent bids count once.
    """
    stage = F.col("release_status")
    # Re-sent bids are told by a digest, so that their payloads need not be shuffled.
    bids = payload_columns(log.where(stage == STAGE_BID).withColumn("event", F.sha2(F.to_json(F.struct(*log.columns)), 256)), ["bid_price"])
    price = F.when(F.col("bid_price").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("bid_price").cast("double"))
    bids = bids.select(DAY, "sources", "channels", "release_session", price.alias("price"), "event").dropDuplicates(["event"]).drop("event")
    later = {"won": STAGE_EXPOSURE, "clicked": STAGE_CLICK, "registered": STAGE_REGISTER}
    sessions = (log.where(F.col("release_session").isNotNull() & stage.isin(*later.values()))
                .groupBy("release_session")
                .agg(*(F.max(stage == code).alias(name) for name, code in later.items()))
                .where("won"))
    report = (bids.join(sessions, "release_session", "left").groupBy(DAY, "sources", "channels")
              .agg(F.count(F.lit(1)).alias("bids"), *(F.count_if(F.col(name)).alias(name) for name in later),
                   F.coalesce(F.sum(F.when(F.col("won"), F.col("price"))), F.lit(0.0)).alias("spend")))
    return report.select("*", F.try_divide("spend", "clicked").alias("cost_per_click"),
                         F.try_divide("spend", "registered").alias("cost_per_registration"))
