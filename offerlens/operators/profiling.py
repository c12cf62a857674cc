"""Profiles and summaries: funnels, frequencies, distinct counts, distributions, correlations and top lists.

Every summary is one grouped aggregation (partial aggregation before the shuffle), or a few fixed expressions
over a single global aggregate. Quantiles are exact unless the name says approximate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.config import RECEIVED, TRANSACTION
from offerlens.functions.columns import money
from offerlens.session import work_dir
from offerlens.sources.store import write_table


def _share(n: Column, total: Column | float, digits: int = 6) -> Column:
    return F.round(F.try_divide(n.cast("double"), total if isinstance(total, Column) else F.lit(float(total))),
                   digits)


def offer_funnel(outcomes: DataFrame) -> DataFrame:
    """Per offer type: sent, viewed, completed, successful, profit, and both view rules' counts and rates.

    ``outcomes`` carries ``viewed``/``success`` (any view counts) and ``viewed_same``/``success_same``.
    """
    agg = outcomes.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("sent"),
        F.sum("viewed").alias("viewed"),
        F.sum("completed").alias("completed"),
        F.sum("success").alias("success"),
        F.sum("profit_in_duration").alias("profit"),
        F.sum("viewed_same").alias("viewed_same_offer"),
        F.sum("success_same").alias("success_same_offer"),
    )
    return agg.select(
        "offer_type", F.col("sent").cast("bigint").alias("sent"),
        *[F.col(c).cast("bigint").alias(c) for c in ("viewed", "completed", "success")],
        F.col("profit").cast("decimal(18,2)").alias("profit"),
        F.col("viewed_same_offer").cast("bigint").alias("viewed_same_offer"),
        F.col("success_same_offer").cast("bigint").alias("success_same_offer"),
        _share(F.col("viewed"), F.col("sent")).alias("view_rate"),
        _share(F.col("success"), F.col("sent")).alias("success_rate"),
    )


def channel_response(outcomes: DataFrame, channels: list[str]) -> DataFrame:
    """Per campaign hour and channel: receipts whose offer used the channel, how many were viewed and successful,
    and the two rates.

    A receipt counts once for every channel of its offer (at most the catalogue's checked channel count), and
    the counts are partial aggregates before the shuffle, so each task sends one row per hour and channel.
    """
    if not channels:
        return outcomes.sparkSession.createDataFrame(
            [], "time bigint, channel string, sent bigint, viewed bigint, success bigint, view_rate double, "
                "success_rate double")
    used = F.explode(F.array(*[F.when(F.col(f"channel_{c}") == 1, F.lit(c)) for c in channels]))
    rows = outcomes.select("time", "viewed", "success", used.alias("channel")).filter(F.col("channel").isNotNull())
    agg = rows.groupBy("time", "channel").agg(F.count(F.lit(1)).alias("sent"), F.sum("viewed").alias("viewed"),
                                              F.sum("success").alias("success"))
    return agg.select(
        F.col("time").cast("bigint").alias("time"), "channel", F.col("sent").cast("bigint").alias("sent"),
        F.col("viewed").cast("bigint").alias("viewed"), F.col("success").cast("bigint").alias("success"),
        _share(F.col("viewed"), F.col("sent")).alias("view_rate"),
        _share(F.col("success"), F.col("sent")).alias("success_rate"))


def spend_by_offer(forward: DataFrame, offers: DataFrame, spend_col: str = "spent_10_days") -> DataFrame:
    """Forward spend per offer (level ``offer``) and per offer type (level ``type``): rows, total and mean."""
    rows = forward.join(offers.select(F.col("id").alias("offer_id"), "offer_type"), "offer_id", "inner")
    agg = (rows.groupingSets([["offer_type", "offer_id"], ["offer_type"]], "offer_type", "offer_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(spend_col).alias("total"), F.grouping_id().alias("gid")))
    return agg.select(
        F.when(F.col("gid") == 0, "offer").otherwise("type").alias("level"), "offer_type", "offer_id",
        F.col("n").cast("bigint").alias("n"), F.col("total").cast("decimal(18,2)").alias("total"),
        F.round(F.col("total").cast("double") / F.col("n"), 4).alias("mean"))


def offer_lift(outcomes: DataFrame, offers: DataFrame, profit: str = "profit_10_days") -> DataFrame:
    """Per offer, the mean forward profit of receipts that were seen minus that of unseen ones.

    Receipts are compared within their campaign (``time``), and campaigns weigh as their seen receipts do. A campaign
    without receipts on both sides is left out; an offer without any campaign left has counts of 0 and no lift.
    """
    y = F.col(profit).cast("double")
    sides = {"seen": F.when(F.col("viewed") == 1, y), "unseen": F.when(F.col("viewed") == 0, y)}
    campaigns = outcomes.groupBy("offer_id", "time").agg(*[
        f(v).alias(f"{name}_{s}") for s, v in sides.items() for name, f in (("n", F.count), ("m", F.avg), ("v", F.var_samp))
    ]).where("n_seen > 0 and n_unseen > 0")
    # Weights are divided by all seen receipts of the offer after the sums.
    n = F.col("n_seen")
    error = n * n * (F.col("v_seen") / n + F.col("v_unseen") / F.col("n_unseen"))
    found = campaigns.groupBy("offer_id").agg(
        F.sum("n_seen").alias("n_seen"), F.sum("n_unseen").alias("n_unseen"), F.count("*").alias("n_campaigns"),
        F.sum(n * (F.col("m_seen") - F.col("m_unseen"))).alias("difference"),
        F.when(F.min(F.least("n_seen", "n_unseen")) > 1, F.sqrt(F.sum(error))).alias("error"))
    return offers.select(F.col("id").alias("offer_id")).join(found, "offer_id", "left").select(
        "offer_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_seen", "n_unseen", "n_campaigns")],
        (F.col("difference") / F.col("n_seen")).alias("lift"), (F.col("error") / F.col("n_seen")).alias("std_error"))


def null_profile(people: DataFrame, columns: tuple[str, ...] = ("id", "gender", "age", "income",
                                                                 "became_member_on")) -> DataFrame:
    """Null count and share per column, and how many rows carry each number of nulls."""
    nulls = [F.col(c).isNull().cast("int") for c in columns]
    per_row = people.select(*[n.alias(f"z_{c}") for n, c in zip(nulls, columns)],
                            sum(nulls, F.lit(0)).alias("n_nulls"))
    # One aggregation gives both: per-column sums over all rows and row counts per number of nulls.
    agg = (per_row.groupBy("n_nulls")
           .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f"z_{c}").alias(f"z_{c}") for c in columns]))
    totals = agg.select(
        F.sum("rows").over(_everything()).alias("total"), "n_nulls", "rows",
        *[F.sum(f"z_{c}").over(_everything()).alias(f"z_{c}") for c in columns])
    col_rows = F.array(*[F.struct(F.lit("column").alias("kind"), F.lit(c).alias("name"),
                                  F.col(f"z_{c}").cast("bigint").alias("n_null")) for c in columns])
    by_column = (totals.limit(1).select("total", F.explode(col_rows).alias("r"))
                 .select("r.kind", "r.name", "r.n_null", "total"))
    by_row = totals.select(F.lit("row").alias("kind"), F.col("n_nulls").cast("string").alias("name"),
                           F.col("rows").cast("bigint").alias("n_null"), "total")
    return by_column.unionByName(by_row).select(
        "kind", "name", "n_null", _share(F.col("n_null"), F.col("total")).alias("share"))


def _everything():
    # Used only on tables of a few rows (one per number of nulls), after aggregation.
    return Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def value_counts(events: DataFrame, people: DataFrame) -> DataFrame:
    """Frequencies, nulls included, of event kinds, offer ids, genders and campaign sizes."""
    ev = events.select(
        F.explode(F.array(
            F.struct(F.lit("event").alias("column"), F.col("event").alias("value")),
            F.struct(F.lit("offer_id").alias("column"), F.col("offer_id").alias("value")),
            F.struct(F.lit("campaign").alias("column"),
                     F.when(F.col("event") == F.lit(RECEIVED), F.col("time").cast("string")).alias("value")),
        )).alias("v"),
        (F.col("event") == F.lit(RECEIVED)).alias("is_receipt"),
    ).filter((F.col("v.column") != "campaign") | F.col("is_receipt")).select("v.column", "v.value")
    genders = people.select(F.lit("gender").alias("column"), F.col("gender").alias("value"))
    return (ev.unionByName(genders).groupBy("column", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def distinct_counts(events: DataFrame, profile: DataFrame) -> DataFrame:
    """Exact distinct persons, receivers, offers, hours, campaign hours and profiles."""
    is_rec = F.col("event") == F.lit(RECEIVED)
    ev = events.agg(
        F.count_distinct("person").alias("persons"),
        F.count_distinct(F.when(is_rec, F.col("person"))).alias("receivers"),
        F.count_distinct("offer_id").alias("offers"),
        F.count_distinct("time").alias("hours"),
        F.count_distinct(F.when(is_rec, F.col("time"))).alias("campaign_hours"),
    )
    pr = profile.agg(F.count_distinct("id").alias("profiles"))
    measures = ["persons", "receivers", "offers", "hours", "campaign_hours"]
    a = ev.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("n"))
                                      for m in measures])).alias("r")).select("r.measure", "r.n")
    b = pr.select(F.lit("profiles").alias("measure"), F.col("profiles").cast("bigint").alias("n"))
    return a.unionByName(b)


def approx_distinct_counts(events: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct persons per (hour, kind) from sketches of ``2**lg_k`` registers, which keep small sets as
    they are: counts below 100 are exact, larger ones have a standard error of about 1.6 %."""
    return (events.groupBy("time", "event")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person", lg_k)).cast("bigint").alias("approx_persons")))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, linear-interpolated quartiles and max of each column, nulls skipped.

    Quartiles are exact. Values are first counted per distinct value across the cluster; ranges of them are then ranked
    apart, each from the number of rows in the ranges before it, so no task holds all values of a column.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])).alias("v")
    ).select("v.column", "v.x").filter(F.col("x").isNotNull())
    counted = long.groupBy("column", "x").agg(F.count(F.lit(1)).alias("w"))
    ranged = write_table(counted.repartitionByRange("column", "x").withColumn("part", F.spark_partition_id()),
                         work_dir(df.sparkSession, "value-ranges"))
    x, w = F.col("x"), F.col("w")
    stats = ranged.groupBy("column").agg(
        F.sum(w).alias("count"), (F.sum(x * w) / F.sum(w)).alias("mean"), F.min(x).alias("min"), F.max(x).alias("max"))
    before = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranged.groupBy("column", "part").agg(F.sum(w).alias("n")).select(
        "column", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    up_to = Window.partitionBy("column", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.withColumn("within", F.sum(w).over(up_to)).join(F.broadcast(starts), ["column", "part"])
              .withColumn("rank", F.col("start") + F.col("within")).join(F.broadcast(stats), "column"))

    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    place = {name: (F.col("count") - 1) * share for name, share in quartiles.items()}
    out = ranked.groupBy(*stats.columns).agg(
        F.sum(F.pow(x - F.col("mean"), 2) * w).alias("squares"),  # around the mean, for stability
        *[F.min(F.when(F.col("rank") > end(at), x)).alias(f"{name}_{end.__name__}")
          for name, at in place.items() for end in (F.floor, F.ceil)])

    def between(name: str):
        low, high = F.col(f"{name}_floor"), F.col(f"{name}_ceil")
        return (low + (place[name] - F.floor(place[name])) * (high - low)).alias(name)

    return out.select("column", F.col("count").cast("bigint").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("std"),
                      "min", *[between(name) for name in quartiles], "max")


def histogram(values: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins per column of a long ``(column, x)`` table; the last bin holds the maximum.

    Bin ``i`` covers ``[lo + (i-1)w, lo + iw)`` with ``w = (max - min) / bins``; empty bins appear with 0.
    """
    v = values.filter(F.col("x").isNotNull())
    ranges = v.groupBy("column").agg(F.min("x").alias("vmin"), F.max("x").alias("vmax"))
    # The range table has one row per column, so it is broadcast.
    binned = v.join(F.broadcast(ranges), "column")
    width = (F.col("vmax") - F.col("vmin")) / F.lit(float(bins))
    raw = F.floor((F.col("x") - F.col("vmin")) / width).cast("int") + 1
    bin_no = F.when(F.col("vmax") == F.col("vmin"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = binned.groupBy("column", bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = ranges.select("column", "vmin", "vmax",
                             F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("vmax") - F.col("vmin")) / F.lit(float(bins))
    return (all_bins.join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int").alias("bin"),
                    (F.col("vmin") + (F.col("bin") - 1) * w).alias("lo"),
                    (F.col("vmin") + F.col("bin") * w).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def density_estimate(values: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of column ``x`` on ``points`` even grid points from min to max.

    Bandwidth ``h = 1.06 * std * n^(-1/5)`` (Silverman's rule with the sample std). Equal values are counted
    together first; each distinct value then adds its weighted kernel to every grid point, and the sums per grid
    point are partial aggregates, so each task sends at most ``points`` rows to the shuffle.
    """
    v = values.select(F.col("x").cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = v.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"),
                  F.max("x").alias("hi")).first()
    n, sd, lo, hi = stats["n"], stats["sd"], stats["lo"], stats["hi"]
    spark = values.sparkSession
    if not n or sd is None or sd == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = 1.06 * sd * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    norm = 1.0 / (h * math.sqrt(2 * math.pi))
    distinct = v.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    grid = F.array(*[F.lit(lo + i * step) for i in range(points)])
    kernels = F.transform(grid, lambda g: F.col("w") * F.exp(-F.pow((g - F.col("x")) / F.lit(h), 2) / 2))
    sums = (distinct.select(F.posexplode(kernels).alias("i", "k"))
            .groupBy("i").agg(F.sum("k").alias("s")))
    return sums.select(
        (F.col("i") + 1).cast("int").alias("point"), (F.lit(lo) + F.col("i") * F.lit(step)).alias("x"),
        (F.col("s") * F.lit(norm / n)).alias("density"))


def target_correlation(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Pearson correlation of each feature with the label over complete pairs, ranked by absolute value."""
    parts = []
    for f in features:
        x, y = F.col(f).cast("double"), F.col(label).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        parts.append(F.struct(
            F.lit(f).alias("feature"), F.count_if(both).cast("bigint").alias("n_pairs"),
            F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)).alias("corr")
        ).alias(f"c_{f}"))
    one = df.agg(*parts)
    long = one.select(F.explode(F.array(*[F.col(f"c_{f}") for f in features])).alias("c")).select("c.*")
    long = long.withColumn("corr", F.when((F.col("n_pairs") >= 2) & ~F.isnan("corr"), F.col("corr")))
    # One row per feature: ranking a handful of rows.
    w = Window.orderBy(F.abs("corr").desc_nulls_last(), "feature")
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def top_spenders(events: DataFrame, people: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` persons with the largest spend (ties by person), with their demographics."""
    spend = (events.filter((F.col("event") == F.lit(TRANSACTION)) & F.col("amount").isNotNull())
             .groupBy("person").agg(F.sum(money("amount")).alias("spend"),
                                     F.count(F.lit(1)).alias("n_transactions")))
    top = spend.orderBy(F.col("spend").desc(), F.col("person").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("spend").desc(), F.col("person").asc())).cast("int"))
    # The top list has at most n rows: it is broadcast to pick out their profiles, and the two small tables meet.
    demo = (people.select(F.col("id").alias("person"), "age", "gender", "income")
            .join(F.broadcast(ranked.select("person")), "person", "left_semi"))
    return (ranked.join(F.broadcast(demo), "person", "left")
            .select("rank", "person", F.col("spend").cast("decimal(18,2)").alias("spend"),
                    F.col("n_transactions").cast("bigint").alias("n_transactions"), "age", "gender", "income"))


def customer_value(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per person of the log: offers received, viewed, successful, spend, rewards paid and the net."""
    spend = (events.groupBy("person")
             .agg(F.sum(F.when((F.col("event") == F.lit(TRANSACTION)), money("amount"))).alias("spend")))
    offers = outcomes.groupBy("person").agg(
        F.count(F.lit(1)).alias("n_received"), F.sum("viewed").alias("n_viewed"),
        F.sum("success").alias("n_success"), F.sum("actual_reward").alias("rewards"))
    j = spend.join(offers, "person", "left")
    zero = lambda c, t: F.coalesce(F.col(c), F.lit(0)).cast(t)
    return j.select("person", zero("n_received", "bigint").alias("n_received"),
                    zero("n_viewed", "bigint").alias("n_viewed"), zero("n_success", "bigint").alias("n_success"),
                    zero("spend", "decimal(18,2)").alias("spend"), zero("rewards", "decimal(18,2)").alias("rewards"),
                    (zero("spend", "decimal(18,2)") - zero("rewards", "decimal(18,2)")).cast("decimal(18,2)")
                    .alias("net"))


def key_coverage(profile: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct ids in both tables, only in the profile, only in the log; events of those ids."""
    per_person = events.groupBy("person").agg(F.count(F.lit(1)).alias("n_events"))
    ids = profile.select(F.col("id").alias("person"), F.lit(1).alias("in_profile")).distinct()
    j = ids.join(per_person, "person", "full_outer")
    side = (F.when(F.col("in_profile").isNotNull() & F.col("n_events").isNotNull(), "both")
            .when(F.col("in_profile").isNotNull(), "profile_only").otherwise("events_only"))
    agg = (j.filter(F.col("person").isNotNull()).groupBy(side.alias("side"))
           .agg(F.count(F.lit(1)).alias("n_ids"), F.sum("n_events").alias("n_events")))
    sides = events.sparkSession.createDataFrame([("both",), ("profile_only",), ("events_only",)], "side string")
    return sides.join(F.broadcast(agg), "side", "left").select(
        "side", F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"))


def approx_quantiles(values: DataFrame, probs: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of column ``x`` (Greenwald-Khanna sketch, rank error about 1/accuracy)."""
    q = values.agg(F.percentile_approx("x", list(probs), accuracy).alias("v"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"),
                                           F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("double").alias("value"))
