"""Exploratory reports: the revenue cube and sketch-based approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import elapsed_minutes
from reelmart.operators.sizing import estimate_small_task_count
from reelmart.plans.star import StarSchema
from reelmart.reports import measures as m

# Bit that each cube column sets in the ``rolled_up`` grouping ID when it is rolled up.
CUBE_BITS = {"year": 8, "store_key": 4, "category_name": 2, "rating": 1}
# A HyperLogLog sketch has 2 ** SKETCH_BITS registers, for a standard error of about 0.8%.
SKETCH_BITS = 14
# A percentile's rank error is at most 1 / PERCENTILE_ACCURACY of the group's row count.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
# With n counters, frequent-items sketch error is at most 2.7 / n of all rows: here, 0.45 of the threshold.
COUNTERS_PER_HEAVY_HITTER = 6
SKETCH_MERGE_PARTITIONS = 256


def revenue_cube(spark: SparkSession, warehouse: StarSchema | str) -> DataFrame:
    """Build a cube of revenue, payment count and exact distinct payers over year, store, category and rating.

    ``rolled_up`` is the grouping ID (bit values 8, 4, 2, 1), which distinguishes a null rating from a subtotal.

    Payments are pre-aggregated per customer at the finest grain, so rows per customer are bounded by the cube
    size. One row per customer is then flagged in each coarser cell, which makes the distinct count additive.
    Only the finest-grain cells are expanded into the 16 grouping sets, never the payment or customer rows.
    """
    star = StarSchema.open(spark, warehouse)
    per_customer = (
        m.with_film_attributes(
            star, star["fact_payment"], "payment_id", "category_name", "rating"
        )
        .withColumn("year", F.year("payment_date_actual"))
        .groupBy("customer_id", *CUBE_BITS)
        .agg(m.sum_revenue(), m.payments())
    )
    payer_counts = F.array(
        *(
            F.sum(F.getbit("_first_in", F.lit(gid)))
            for gid in range(2 ** len(CUBE_BITS))
        )
    )
    grouping_columns = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_BITS.items()
    }
    cells = (
        _add_first_occurrence_mask(per_customer)
        .groupBy(*CUBE_BITS)
        .agg(
            m.roll_up_revenue(),
            *m.roll_up_counts("payment_count"),
            payer_counts.alias("payers"),
        )
        .select("*", F.posexplode("payers").alias("rolled_up", "paying_customers"))
        .withColumns(grouping_columns)
        .groupBy("rolled_up", *CUBE_BITS)
        .agg(
            m.roll_up_revenue(), *m.roll_up_counts("payment_count", "paying_customers")
        )
    )
    with_store_ids = cells.join(
        star["dim_store"].select("store_key", "store_id"), "store_key", "left"
    )
    return with_store_ids.select(
        *("store_id" if column == "store_key" else column for column in cells.columns)
    )


def _add_first_occurrence_mask(per_customer: DataFrame) -> DataFrame:
    """Add the ``_first_in`` bitmask, where bit N flags a customer's first row in each cell of grouping ID N.

    Each sort order handles every grouping set that is a prefix of it, so six sort orders cover all 16 sets.
    All windows partition by customer and share one shuffle.
    """
    columns = list(CUBE_BITS)
    num_partitions = estimate_small_task_count(per_customer)
    sort_orders = [
        *(columns[offset:] + columns[:offset] for offset in range(len(columns))),
        columns[::2],
        columns[1::2],
    ]
    df = (
        per_customer.repartition(num_partitions, "customer_id")
        if num_partitions
        else per_customer
    )
    df = df.withColumn("_first_in", F.lit(0))
    previous = F.col("_previous")
    seen_ids = set()
    for sort_order in sort_orders:
        grouping_id = sum(CUBE_BITS.values())
        is_first = previous.isNull()
        first_flags = {grouping_id: is_first}
        for name in sort_order:
            grouping_id = grouping_id - CUBE_BITS[name]
            is_first = is_first | ~previous[name].eqNullSafe(F.col(name))
            first_flags[grouping_id] = is_first
        # Skip grouping sets already handled: sort orders with a common prefix could each flag a different row.
        mask = sum(
            F.shiftleft(first_flags[gid].cast("int"), gid)
            for gid in first_flags
            if gid not in seen_ids
        )
        seen_ids.update(first_flags)
        window = Window.partitionBy("customer_id").orderBy(*sort_order)
        df = df.withColumn("_previous", F.lag(F.struct(*sort_order)).over(window))
        df = df.withColumn("_first_in", F.col("_first_in").bitwiseOR(mask)).drop(
            "_previous"
        )
    return df


def approx_active_customers(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Return exact rental counts and approximate distinct renters by store and month, store, month and overall.

    Each rental is added to one HyperLogLog sketch; coarser levels merge those sketches.
    """
    star = StarSchema.open(spark, warehouse)
    sketches = (
        star["fact_rental"]
        .groupBy(
            "store_key", F.trunc("rental_date_actual", "month").alias("month_start")
        )
        .agg(m.rentals(), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("renters"))
    )
    levels = F.lit(["store_month", "store", "month", "total"])
    return (
        m.with_store_id(star, sketches)
        .cube("store_id", "month_start")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            *m.roll_up_counts("total_rentals"),
            F.hll_sketch_estimate(F.hll_union_agg("renters")).alias("active_customers"),
        )
        .select("level", "store_id", "month_start", "total_rentals", "active_customers")
    )


def approx_duration_percentiles(
    spark: SparkSession, warehouse: StarSchema | str
) -> DataFrame:
    """Return approximate p50, p90 and p99 rental durations in minutes per category."""
    star = StarSchema.open(spark, warehouse)
    returned = star["fact_rental"].filter(
        F.col("return_date_actual") >= F.col("rental_date_actual")
    )
    minutes = elapsed_minutes("rental_date_actual", "return_date_actual")
    estimates = F.percentile_approx(
        minutes, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        m.with_film_attributes(star, returned, "rental_id", "category_name")
        .groupBy("category_name")
        .agg(
            m.rentals("returned_rentals"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, warehouse: StarSchema | str, one_in: int = 10_000
) -> DataFrame:
    """Find films and customers with at least ``1 / one_in`` of all rentals, using frequent-items sketches.

    Estimates never undercount, and overcount by less than half the threshold, so there are no false negatives
    and nothing below half the threshold is returned. Only sketches are shuffled; they are merged in two stages.
    """
    star = StarSchema.open(spark, warehouse)
    keys = {"film": "film_key", "customer": "customer_id"}
    max_items_tracked = COUNTERS_PER_HEAVY_HITTER * one_in
    sketches = (
        star["fact_rental"]
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_PARTITIONS)))
        .agg(
            m.rentals("all_rentals"),
            *(
                F.expr(f"approx_top_k_accumulate({key}, {max_items_tracked}) AS {name}")
                for name, key in keys.items()
            ),
        )
        .unpivot("all_rentals", list(keys), "dimension_name", "sketch")
        .groupBy("dimension_name")
        .agg(
            *m.roll_up_counts("all_rentals"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    estimates = sketches.select(
        "*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    )
    heavy_hitters = estimates.filter(F.col("count") * one_in >= F.col("all_rentals"))
    join_condition = (F.col("dimension_name") == "film") & (
        F.col("item") == F.col("film_key")
    )
    return heavy_hitters.join(star.films("film_id"), join_condition, "left").select(
        "dimension_name",
        F.coalesce("film_id", "item").alias("member_id"),
        F.col("count").alias("estimated_rentals"),
        "all_rentals",
    )
