"""When diners come, when they stop coming, and under which code they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.points import PointsRule
from .dealing import in_shares, tasks_for
from .loyalty import priced_purchases
from .points import POINTS_TYPE, loyalty_points


def visit_streaks(purchases: DataFrame) -> DataFrame:
    """Each customer's runs of consecutive calendar days with a purchase.

    Purchases are reduced to days before the window, so that a customer is at
    most one row per calendar day there.
    """
    tasks = tasks_for(purchases)
    dated = purchases.where(F.col("order_date").isNotNull()).select("customer_id", "order_date")
    days = in_shares(dated, tasks, "order_date").distinct().repartition(tasks, "customer_id")
    # Consecutive days keep the same distance to their number.
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
    return (days.withColumn("_start", F.date_sub("order_date", number))
            .groupBy("customer_id", "_start")
            .agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days"))
            .drop("_start"))


def member_churn(purchases: DataFrame, memberships: DataFrame, promo_days: int = 8,
                 stop_days: int = 30) -> DataFrame:
    """Whether each member stopped buying within ``stop_days`` after their
    promotion of ``promo_days`` days from the join day.

    Members who never bought since joining are left out, and so are those
    whose time isn't over on the last day of all purchases.
    """
    bought = purchases.groupBy("customer_id").agg(F.max("order_date").alias("last_purchase"))
    end = purchases.agg(F.max("order_date").alias("_end"))  # one row
    promo_end = F.date_add("join_date", promo_days - 1)
    over = F.date_add("promo_end", stop_days)
    return (memberships.select("customer_id", "join_date").join(bought, "customer_id")
            .where("last_purchase >= join_date")
            .withColumn("promo_end", promo_end).crossJoin(F.broadcast(end)).where(over < F.col("_end"))
            .select("customer_id", "promo_end", "last_purchase", (F.col("last_purchase") <= over).alias("churned")))


def typed_alike(code: Column) -> Column:
    """A customer code without outer spaces (U+0020) and with A to Z in lower case."""
    return F.translate(F.btrim(code, F.lit(" ")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mistyped_member_purchases(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                              rule: PointsRule) -> DataFrame:
    """Purchases under a code that is no member's but typed alike to one or
    several, a row for each, with the points they would have earned."""
    units = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("units"))
    members = memberships.select("customer_id")
    strangers = units.join(members, "customer_id", "left_anti")
    typed = (strangers.select(F.col("customer_id").alias("typed_id"), "units", typed_alike(F.col("customer_id")).alias("_code"))
             .join(members.withColumn("_code", typed_alike(F.col("customer_id"))), "_code").drop("_code"))
    codes = typed.select(F.col("typed_id").alias("customer_id")).distinct()
    earned = loyalty_points(purchases.join(codes, "customer_id", "left_semi"), menu, rule)
    return (typed.join(earned.withColumnRenamed("customer_id", "typed_id"), "typed_id", "left")
            .select("typed_id", "customer_id", "units",
                    F.coalesce("total_points", F.lit(0)).cast(POINTS_TYPE).alias("points")))


def membership_spend_lift(purchases: DataFrame, menu: DataFrame, memberships: DataFrame, months: int = 3) -> DataFrame:
    """How much more members' spend changes around their join month than that
    of diners who never joined and bought as often before.

    A change is the spend in the ``months`` after a join month less that in
    those before it.  Join months whose surroundings the purchases don't cover
    are left out, and so are members no one is comparable to.

    Purchases are summed per diner and month and dealt out by diner once; all that
    follows works on those rows, and leaves them as sums per join month and
    number of earlier purchases.
    """
    month = F.trunc("order_date", "month")
    tasks = tasks_for(purchases)
    priced = priced_purchases(purchases, menu).where(F.col("order_date").isNotNull()).select("customer_id", month.alias("month"), "price")
    monthly = (in_shares(priced, tasks, "month").groupBy("customer_id", "_share", "month")
               .agg(F.sum("price").alias("spend"), F.count(F.lit(1)).alias("units")).drop("_share").repartition(tasks, "customer_id"))
    bounds = F.broadcast(priced.agg(F.add_months(F.min("month"), months).alias("first"), F.add_months(F.max("month"), -months).alias("last"))
                         .where("first <= last"))  # one row
    joined = (memberships.select("customer_id", F.trunc("join_date", "month").alias("joined")).repartition(tasks, "customer_id")
              .groupBy("customer_id", "joined").agg(F.count(F.lit(1)).alias("times")))

    # Side 0 makes a row for every diner, active or not: members have it in their join month, others without a month.
    side, member = F.col("_k"), F.col("joined").isNotNull()
    sides = F.explode(F.array(*(F.lit(k) for k in range(-months, months + 1))))
    around = monthly.join(joined, "customer_id", "left").select("*", sides.alias("_k")).select(
        "customer_id", "joined", F.when(~member & (side != 0), 1).otherwise(F.coalesce("times", F.lit(1))).alias("n"),
        F.when(side == 0, F.col("joined")).otherwise(F.expr("add_months(month, -_k)")).alias("join_month"),
        F.when(side > 0, F.col("spend")).when(side < 0, -F.col("spend")).otherwise(0).alias("change"),
        F.when(side < 0, F.col("units")).otherwise(0).alias("before"))
    judged = "customer_id is not null and join_month between first and last and join_month = coalesce(joined, join_month)"
    changes = (around.crossJoin(bounds).where(f"join_month is null or {judged}").groupBy("customer_id", "joined", "n", "join_month")
               .agg(F.sum("change").cast("double").alias("change"), F.sum("before").alias("before")))
    sums = changes.groupBy("join_month", "before").agg(
        F.sum(F.when(member, F.col("n"))).alias("members"), F.sum(F.when(member, F.col("change") * F.col("n"))).alias("member_change"),
        F.sum(F.when(~member, F.col("n"))).alias("others"), F.sum(F.when(~member, F.col("change"))).alias("other_change"))

    # Others who bought nothing in any of the months changed by nothing: in each month, everyone but the active ones.
    everyone = F.col("join_month").isNull()
    in_months = F.when(everyone, F.expr("sequence(first, last, interval 1 month)")).otherwise(F.array("join_month"))
    active = F.sum(F.when(~F.col("everyone"), F.col("others"))).over(Window.partitionBy("join_month"))
    idle = F.col("others") - F.coalesce(active, F.lit(0))
    compared = (sums.crossJoin(bounds).select("*", everyone.alias("everyone")).withColumn("join_month", F.explode(in_months))
                .withColumn("others", F.when(F.col("everyone"), idle).otherwise(F.col("others")))
                .groupBy("join_month", "before")
                .agg(F.sum("members").alias("members"), F.sum("member_change").alias("member_change"),
                     (F.sum("other_change") / F.nullif(F.sum("others"), F.lit(0))).alias("other"))
                .where("members > 0 and other is not null"))
    return (compared.groupBy("join_month")
            .agg(F.sum("members").alias("members"), (F.sum("member_change") / F.sum("members")).alias("member_change"),
                 (F.sum(F.col("other") * F.col("members")) / F.sum("members")).alias("other_change"))
            .withColumn("lift", F.col("member_change") - F.col("other_change")))
