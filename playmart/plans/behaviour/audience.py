"""Audience growth, retention and subscription reports.

Each report first aggregates the event log to one row per user and day or month. This bounds the
per-user window partitions by the number of periods, however active the account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import (
    HOUR_MS,
    LAST_MS,
    epoch_ms_to_date,
    elapsed_ms,
    is_valid_epoch_ms,
    epoch_ms_to_month,
)
from playmart.functions.listening import (
    CLOSE_PAGE,
    FREE_LEVEL,
    OFFER_PAGE,
    PLAY_PAGE,
    UPGRADE_PAGE,
    is_paid,
    is_play,
)
from playmart.functions.values import present, total
from playmart.operators.joins import lookup
from playmart.operators.ordered import exact_median
from playmart.sources.storage import materialize

_ACTIVE_WINDOW_DAYS = (1, 7, 28)


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active listener counts and new users for each day.

    Each active day covers a user until their next active day, so plain sums count each user once
    per window. Only daily aggregates are exploded over the following days, not per-user rows.
    """
    max_window_days = max(_ACTIVE_WINDOW_DAYS)
    user_window = Window.partitionBy("userid").orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(user_window), "day")
    day_offset = F.col("age")
    return (
        events.filter(is_play() & is_valid_epoch_ms("ts") & present("userid"))
        .select("userid", epoch_ms_to_date("ts").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(days_to_next, F.lit(max_window_days)).alias("stands_for"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "stands_for")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("newcomers"))
        .withColumn("age", F.expr("explode(sequence(0, stands_for - 1))"))
        .groupBy(F.date_add("day", day_offset).alias("play_date"))
        .agg(
            *(
                total("users", day_offset < days).alias(f"active_{days}d")
                for days in _ACTIVE_WINDOW_DAYS
            ),
            total("newcomers", day_offset == 0).alias("new_users"),
        )
        .filter("active_1d > 0")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly sign-up cohort that plays in each month since."""
    is_valid_registration = F.expr(
        f"registration >= 0 AND registration < {LAST_MS + 1}"
    )
    user_window = Window.partitionBy("userid")
    user_months = (
        events.filter(present("userid"))
        .groupBy("userid", F.when(is_play(), epoch_ms_to_month("ts")).alias("month"))
        .agg(
            F.min(F.when(is_valid_registration, F.col("registration"))).alias(
                "registered"
            )
        )
        .select(
            "month",
            F.min("registered").over(user_window).cast("bigint").alias("registered"),
            (F.row_number().over(user_window.orderBy("month")) == 1).alias(
                "counts_user"
            ),
        )
        .filter(present("registered"))
        .withColumn("cohort_month", epoch_ms_to_month("registered"))
    )
    month_offset = _month_index("month") - _month_index("cohort_month")
    return (
        user_months.groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            F.count("*").alias("active_users"),
            F.count_if("counts_user").alias("members"),
        )
        .withColumn(
            "cohort_size", F.sum("members").over(Window.partitionBy("cohort_month"))
        )
        .filter("month_offset >= 0")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
        .select(
            "cohort_month", "month_offset", "cohort_size", "active_users", "retention"
        )
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users reaching the offer, upgrade and paid play steps, by month of first free play."""
    ts = F.col("ts")
    # Aggregate each user's plays to one row; keep one row per timestamp for the two upgrade pages.
    funnel_events = materialize(
        events.filter(present("userid", "ts"))
        .filter(F.col("page").isin(PLAY_PAGE, OFFER_PAGE, UPGRADE_PAGE))
        .groupBy("userid", "page", F.when(~is_play(), ts).alias("at"))
        .agg(
            F.min(F.when(F.col("level") == FREE_LEVEL, ts)).alias("started"),
            F.max(F.when(is_paid(), ts)).alias("last_paid"),
        )
    )
    user_funnels = funnel_events.filter(is_play() & present("started")).select(
        "userid", "started", "last_paid"
    )
    steps = ((OFFER_PAGE, "started", "offered"), (UPGRADE_PAGE, "offered", "paid"))
    for page, previous_step, step in steps:
        visits = funnel_events.filter(F.col("page") == page).select("userid", "at")
        step_times = (
            lookup(visits, user_funnels.select("userid", previous_step), ["userid"])
            .filter(F.col("at") >= F.col(previous_step))
            .groupBy("userid")
            .agg(F.min("at").alias(step))
        )
        user_funnels = user_funnels.join(step_times, "userid", "left")
    user_funnels = materialize(
        user_funnels.filter(is_valid_epoch_ms("started")).withColumns(
            {
                "start_month": epoch_ms_to_month("started"),
                "wait_ms": elapsed_ms("started", "paid"),
            }
        )
    )
    median_time_to_upgrade = exact_median(
        user_funnels, ["start_month"], "wait_ms", slice_width=HOUR_MS
    )
    return (
        user_funnels.groupBy("start_month")
        .agg(
            F.count("*").alias("free_listeners"),
            F.count("offered").alias("saw_offer"),
            F.count("paid").alias("upgraded"),
            F.count_if(F.col("last_paid") >= F.col("paid")).alias("played_paid"),
        )
        .join(median_time_to_upgrade, "start_month", "left")
        .withColumn("median_hours", F.col("median") / HOUR_MS)
        .drop("median")
    )


def subscriber_movement(events: DataFrame) -> DataFrame:
    """Count paying users at each month end, and the subscribers gained and lost that month."""
    is_subscriber = is_paid() & ~F.col("page").eqNullSafe(CLOSE_PAGE)
    was_subscriber = F.lag(is_subscriber, 1, False).over(
        Window.partitionBy("userid").orderBy("month_start")
    )
    monthly_changes = (
        events.filter(present("userid", "level") & is_valid_epoch_ms("ts"))
        .groupBy("userid", epoch_ms_to_month("ts").alias("month_start"))
        .agg(F.max(F.struct("ts", "iteminsession", "level", "page")).alias("latest"))
        .select("userid", "month_start", "latest.level", "latest.page")
        .select(
            "month_start", is_subscriber.alias("pays"), was_subscriber.alias("paid")
        )
        .groupBy("month_start")
        .agg(
            F.count_if(F.expr("pays AND NOT paid")).alias("gained"),
            F.count_if(F.expr("paid AND NOT pays")).alias("lost"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    paying_users = F.sum(F.col("gained") - F.col("lost")).over(
        Window.orderBy("month_start")
    )
    return monthly_changes.select(
        "month_start", paying_users.alias("paying_users"), "gained", "lost"
    )


def _month_index(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
