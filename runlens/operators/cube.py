"""Cube operators over the line-item star schema: measures, slices, drill-downs and cross-tabs.

The cube's fact is ``lineitem``; its hierarchies are date (year, quarter,
month of l_shipdate), geography (region and nation of the order's customer),
segment (c_mktsegment), product (p_type, p_brand, p_partkey) and price tier
(floor(l_extendedprice / 20000), with a space-padded label).

Measures: facts (count), quantity and revenue (exact decimal sums of values
rounded half away from zero to two decimals), avg_price (mean price) and
net_per_unit (sum of discounted price over total quantity, computed from the
two totals, never from averages).

Members are marked All by ``grouping()`` flags, never by NULL, so a real NULL
member stays distinct from All. Grouping sets are evaluated by one Expand and
one aggregation, never by a physical cross join. Dimensions are joined only
when a query names one of their attributes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.exprs import cents, price_tier, sum_money, tier_label
from runlens.plans.runtime import broadcast_small, has_at_most

MEASURES = ["facts", "quantity", "revenue", "avg_price", "net_per_unit"]

# Attribute groups and the dimension tables each one needs.
ORDER_ATTRS = {"region", "nation", "segment", "priority"}
PART_ATTRS = {"p_type", "p_brand", "p_partkey"}
ALL_ATTRS = ["year", "quarter", "month", "region", "nation", "segment", "p_type", "p_brand", "p_partkey",
             "tier", "tier_label"]


def measure_inputs(df: DataFrame) -> DataFrame:
    """Per-fact inputs of the measures, computed once per fact before any grouping-set expansion."""
    return df.withColumns({
        "_qty_cents": cents("l_quantity"),
        "_price_cents": cents("l_extendedprice"),
        "_net": F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount")),
    })


def measure_columns(names: list[str] = MEASURES) -> list[Column]:
    """Aggregate expressions of the named measures over rows carrying ``measure_inputs``."""
    def money(c: str) -> Column:
        return (F.sum(c).cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")

    exprs = {
        "facts": F.count(F.lit(1)),
        "quantity": money("_qty_cents"),
        "revenue": money("_price_cents"),
        "avg_price": F.avg("l_extendedprice"),
        "net_per_unit": F.try_divide(F.sum("_net"), F.sum("l_quantity")),
    }
    return [exprs[n].alias(n) for n in names]


# Additive partial measures: every measure is a function of these sums, so cells can be
# aggregated once from the facts and rolled up further from the (few) cells.
PARTIALS = {
    "_n": lambda: F.count(F.lit(1)),
    "_qc": lambda: F.sum("_qty_cents"),
    "_pc": lambda: F.sum("_price_cents"),
    "_ps": lambda: F.sum("l_extendedprice"),
    "_pn": lambda: F.count("l_extendedprice"),
    "_ns": lambda: F.sum("_net"),
    "_qs": lambda: F.sum("l_quantity"),
}


def partial_measures(facts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` cell with the additive partial sums of every measure."""
    return measure_inputs(facts).groupBy(*keys).agg(*[f().alias(n) for n, f in PARTIALS.items()])


def _measures_from(n: Column, qc: Column, pc: Column, ps: Column, pn: Column, ns: Column, qs: Column,
                   names: list[str]) -> list[Column]:
    exprs = {
        "facts": F.coalesce(n, F.lit(0)).cast("long"),
        "quantity": (qc.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"),
        "revenue": (pc.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"),
        "avg_price": F.when(pn > 0, ps / pn),
        "net_per_unit": F.try_divide(ns, qs),
    }
    return [exprs[m].alias(m) for m in names]


def finish_measures(names: list[str] = MEASURES) -> list[Column]:
    """Measures of one partial row (a cell that needs no further grouping)."""
    return _measures_from(*[F.col(c) for c in PARTIALS], names=names)


def rollup_measures(names: list[str] = MEASURES) -> list[Column]:
    """Aggregate expressions that combine partial rows into measures of their union."""
    sums = [F.sum(c) for c in PARTIALS]
    return _measures_from(*sums, names=names)


def _ship_date_range(df: DataFrame, column: str, year: int) -> Column:
    """year(column) = year, written as a range the parquet scan can push down."""
    dtype = df.schema[column].dataType
    target = "timestamp_ntz" if isinstance(dtype, T.TimestampNTZType) else dtype.simpleString()
    lo = F.lit(f"{year}-01-01 00:00:00").cast(target)
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast(target)
    return (F.col(column) >= lo) & (F.col(column) < hi)


def order_attributes(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Order-level attributes: the customer's segment, nation and region, and the order priority.

    Nation and region are tiny and broadcast after a size check; customer is
    joined to orders once, so the fact table is shuffled only for one join.
    """
    nat = nation.select("n_nationkey", "n_name", "n_regionkey")
    reg = region.select("r_regionkey", "r_name")
    # a many-to-one join keeps the nation rows, so two small inputs give a small geography
    small = has_at_most(nat) and has_at_most(reg)
    hint = F.broadcast if small else (lambda df: df)
    geo = nat.join(hint(reg), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    cust = customer.select("c_custkey", "c_nationkey", "c_mktsegment").join(
        hint(geo), F.col("c_nationkey") == F.col("n_nationkey"), "left")
    return (orders.select("o_orderkey", "o_custkey", "o_orderpriority")
            .join(cust, F.col("o_custkey") == F.col("c_custkey"), "left")
            .select("o_orderkey", F.col("r_name").alias("region"), F.col("n_name").alias("nation"),
                    F.col("c_mktsegment").alias("segment"), F.col("o_orderpriority").alias("priority")))


def star_view(tables: dict[str, DataFrame], attributes: list[str] | None = None,
              facts: DataFrame | None = None) -> DataFrame:
    """The flat table the workload queries: one row per fact with the requested attributes.

    Many-to-one left joins keep every fact once; a missing match leaves its
    attributes NULL. Only the dimensions behind ``attributes`` are joined.
    """
    attrs = set(ALL_ATTRS if attributes is None else attributes)
    f = tables["lineitem"] if facts is None else facts
    if attrs & ORDER_ATTRS:
        oa = order_attributes(tables["orders"], tables["customer"], tables["nation"], tables["region"])
        f = f.join(oa, F.col("l_orderkey") == F.col("o_orderkey"), "left")
    if attrs & PART_ATTRS:
        p = tables["part"].select("p_partkey", "p_type", "p_brand")
        f = f.join(p, F.col("l_partkey") == F.col("p_partkey"), "left")
    ship = F.col("l_shipdate")
    derived = {
        "year": F.year(ship), "quarter": F.quarter(ship), "month": F.month(ship),
        "tier": price_tier("l_extendedprice"), "tier_label": tier_label(price_tier("l_extendedprice")),
    }
    keep = ["l_orderkey", "l_linenumber", "l_partkey", "l_shipdate"]
    cols = [F.col(c) for c in keep]
    for a in ALL_ATTRS:
        if a in attrs:
            cols.append(derived[a].alias(a) if a in derived else F.col(a))
    if "priority" in attrs:
        cols.append(F.col("priority"))
    cols += [F.col(c) for c in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")]
    return f.select(*cols)


# --- measures and slices ----------------------------------------------------------------------------

def grand_total(facts: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """One row of grand totals, also over no facts (facts 0, other measures NULL)."""
    return measure_inputs(facts).agg(*measure_columns(measures))


def bucket_tiers(lineitem: DataFrame) -> DataFrame:
    """Facts and revenue per price tier with its padded label; a NULL price is one NULL tier."""
    t = lineitem.select(price_tier("l_extendedprice").alias("tier"), "l_extendedprice")
    g = t.groupBy("tier").agg(F.count(F.lit(1)).alias("facts"), sum_money("l_extendedprice").alias("revenue"))
    return g.select("tier", tier_label(F.col("tier")).alias("tier_label"), "facts", "revenue")


# The workload's filtered-measure slice: (segment, tier) pairs and (region, leading priority digits).
SEGMENT_TIERS = [("BUILDING", 2), ("MACHINERY", 1), ("HOUSEHOLD", 3)]
REGION_PRIORITIES = [("ASIA", ("1", "2")), ("EUROPE", ("2", "3")), ("AMERICA", ("3", "5"))]


def workload_slice(year: int = 2001, segment_tiers=SEGMENT_TIERS, region_priorities=REGION_PRIORITIES) -> Column:
    """Facts of ``year`` AND one of the (segment, tier) pairs AND one of the (region, priority digit) pairs."""
    seg = reduce(lambda a, b: a | b, [(F.col("segment") == s) & (F.col("tier") == t) for s, t in segment_tiers])
    digit = F.substring("priority", 1, 1)
    reg = reduce(lambda a, b: a | b, [(F.col("region") == r) & digit.isin(*ds) for r, ds in region_priorities])
    return (F.col("year") == year) & seg & reg


def slice_cube(tables: dict[str, DataFrame], predicate: Column, attributes: list[str], year: int | None = None
               ) -> DataFrame:
    """Star-view rows that satisfy ``predicate``; a ``year`` also prunes the fact scan by ship date."""
    facts = tables["lineitem"]
    if year is not None:
        facts = facts.filter(_ship_date_range(facts, "l_shipdate", year))
    return star_view(tables, attributes, facts=facts).filter(predicate)


def filtered_measures(tables: dict[str, DataFrame], year: int = 2001) -> DataFrame:
    """Measures of the workload's filtered slice, one row even when no fact qualifies."""
    s = slice_cube(tables, workload_slice(year), ["year", "tier", "segment", "region", "priority"], year)
    return grand_total(s)


def subset(df: DataFrame, order: list, start: int, count: int, position: str | None = None) -> DataFrame:
    """A zero-based page [start, start + count) of ``df`` in ``order``; count 0 gives only the schema.

    The page is the feature: only ``start + count`` rows are ever ordered,
    with a top-k per partition before the final merge.
    """
    if count <= 0:
        page = df.limit(0)
        return page.select(F.lit(None).cast("long").alias(position), *df.columns) if position else page
    page = df.orderBy(*order).offset(start).limit(count) if start else df.orderBy(*order).limit(count)
    if position is None:
        return page
    # the window sees at most ``count`` rows
    pos = (F.row_number().over(Window.orderBy(*order)) - 1 + F.lit(start)).cast("long")
    return page.select(pos.alias(position), *df.columns)


# --- drill-downs -----------------------------------------------------------------------------------------

def drilldown_level(facts: DataFrame, level: str, measures: list[str] = MEASURES) -> DataFrame:
    """The All member plus every member of ``level``, marked by an is_all flag.

    The facts are aggregated once per member; the All row is combined from
    the member rows and exists even over no facts.
    """
    return drilldown_from_partials(partial_measures(facts, [level]), level, measures)


def drilldown_from_partials(cells: DataFrame, level: str, measures: list[str] = MEASURES) -> DataFrame:
    members = cells.select(F.lit(False).alias("is_all"), F.col(level), *finish_measures(measures))
    all_row = cells.agg(*rollup_measures(measures)).select(
        F.lit(True).alias("is_all"), F.lit(None).cast(cells.schema[level].dataType).alias(level), *measures)
    return all_row.unionByName(members)


def drilldown_members(facts: DataFrame, parent: str, child: str, expand: list, measures: list[str]) -> DataFrame:
    """All, every ``parent`` member, and the ``child`` members of the chosen parents only.

    The facts are aggregated once to (parent, child) cells; the parent and All
    rows are rolled up from those few cells (counts and money sums stay exact).
    """
    cells = partial_measures(facts, [parent, child])
    roll = cells.groupingSets([[parent], [parent, child]], parent, child).agg(
        F.grouping_id(parent, child).alias("_gid"), *rollup_measures(measures))
    level = F.when(F.col("_gid") == 1, parent.capitalize()).otherwise(child.capitalize())
    members = (roll.select(level.alias("level"), parent, child, *measures)
               .filter((F.col("level") != child.capitalize()) | F.col(parent).isin(list(expand))))
    all_row = cells.agg(*rollup_measures(measures)).select(
        F.lit("All").alias("level"), F.lit(None).cast(cells.schema[parent].dataType).alias(parent),
        F.lit(None).cast(cells.schema[child].dataType).alias(child), *measures)
    return all_row.unionByName(members)


def hierarchize(cells: DataFrame, parent: str, child: str) -> DataFrame:
    """Order drilled cells with each parent just before its children: All, then parents ascending
    (NULL last), each followed by its children ascending; ``position`` counts from 1.

    A drill-down holds a few members per level, so one ordered window is small.
    """
    order = [(F.col("level") == "All").desc(), F.col(parent).asc_nulls_last(), F.col(child).asc_nulls_first()]
    return cells.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), *cells.columns)


def crossjoin_levels(facts: DataFrame, levels: list[str], measures: list[str] = MEASURES) -> DataFrame:
    """Every combination of All-or-member over ``levels`` (2^n grouping sets) with its measures.

    Cells whose measures are all NULL are dropped (zero is not empty); cells
    without facts never exist. The facts are aggregated once to the finest
    cells; the 2^n grouping sets expand only those cells, not the facts.
    """
    base = partial_measures(facts, levels)
    g = base.cube(*levels).agg(*[F.grouping(l).alias(f"_{l}_all") for l in levels], *rollup_measures(measures))
    cols = []
    for l in levels:
        cols += [(F.col(f"_{l}_all") == 1).alias(f"{l}_all"), F.col(l)]
    return non_empty(g.select(*cols, *measures), measures)


def non_empty(cells: DataFrame, measures: list[str]) -> DataFrame:
    """Drop cells whose measures are all NULL."""
    return cells.dropna(how="all", subset=measures)


# --- members -------------------------------------------------------------------------------------------

def union_members(*sets: DataFrame, key: list[str]) -> DataFrame:
    """Duplicate-free union of member sets on the member key."""
    return reduce(DataFrame.unionByName, sets).dropDuplicates(key)


def level_members_with_all(tables: dict[str, DataFrame], year: int = 2001, tier: int = 1) -> DataFrame:
    """Every part member (with or without sliced facts) plus All, measures sliced to a year and tier."""
    li = tables["lineitem"]
    sliced = li.filter(_ship_date_range(li, "l_shipdate", year) & (price_tier("l_extendedprice") == tier))
    per_part = measure_inputs(sliced).groupBy("l_partkey").agg(*measure_columns(["facts", "quantity", "revenue"]))
    parts = tables["part"].select("p_partkey", "p_name")
    members = (parts.join(per_part, F.col("p_partkey") == F.col("l_partkey"), "left")
               .select(F.lit(False).alias("is_all"), "p_partkey", "p_name",
                       F.coalesce("facts", F.lit(0)).cast("long").alias("facts"), "quantity", "revenue"))
    total = per_part.agg(F.coalesce(F.sum("facts"), F.lit(0)).cast("long").alias("facts"),
                         F.sum("quantity").cast("decimal(38,2)").alias("quantity"),
                         F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    all_row = total.select(F.lit(True).alias("is_all"), F.lit(None).cast("long").alias("p_partkey"),
                           F.lit(None).cast("string").alias("p_name"), "facts", "quantity", "revenue")
    return union_members(all_row, members, key=["is_all", "p_partkey"])


# Page requests up to this many members are broadcast to the fact scan.
PAGE_BROADCAST_ROWS = 1_000_000


def members_page(tables: dict[str, DataFrame], start: int = 0, count: int = 50000) -> DataFrame:
    """A zero-based page of part members ordered by key, with their total quantity.

    The page is cut first; it holds at most ``count`` members, so it is
    broadcast into the fact scan and only the page's facts are aggregated.
    """
    page = subset(tables["part"].select("p_partkey", "p_name"), [F.col("p_partkey").asc()], start, count,
                  position="position")
    if count <= 0:
        return page.select("position", "p_partkey", "p_name", F.lit(None).cast("decimal(38,2)").alias("quantity"))
    keys = page.select("p_partkey")
    keys = F.broadcast(keys) if count <= PAGE_BROADCAST_ROWS else keys
    li = tables["lineitem"].select("l_partkey", "l_quantity")
    qty = (li.join(keys, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
           .groupBy("l_partkey").agg(sum_money("l_quantity").alias("quantity")))
    return (page.join(qty, F.col("p_partkey") == F.col("l_partkey"), "left")
            .select("position", "p_partkey", "p_name", "quantity"))


def member_properties(nation: DataFrame, region: DataFrame, hierarchy: str = "Geography") -> DataFrame:
    """Unique names of the geography members (All, regions, nations) and of their parents."""
    h = f"[{hierarchy}]"
    all_name = f"{h}.[All]"
    name = lambda level, c: F.concat(F.lit(f"{h}.[{level}].&["), c, F.lit("]"))
    all_row = region.sparkSession.range(1).select(
        F.lit("All").alias("level"), F.lit(all_name).alias("member_unique_name"),
        F.lit(None).cast("string").alias("parent_unique_name"))
    regions = region.select(F.lit("Region").alias("level"), name("Region", F.col("r_name")).alias("member_unique_name"),
                            F.lit(all_name).alias("parent_unique_name"))
    r = broadcast_small(region.select("r_regionkey", "r_name"))
    nations = nation.join(r, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
        F.lit("Nation").alias("level"), name("Nation", F.col("n_name")).alias("member_unique_name"),
        F.when(F.col("r_name").isNotNull(), name("Region", F.col("r_name"))).alias("parent_unique_name"))
    return (reduce(DataFrame.unionByName, [all_row, regions, nations])
            .withColumn("hierarchy_unique_name", F.lit(h)))


# --- cell properties and calculated members ----------------------------------------------------------------

# Display properties per measure, as a client's CELL PROPERTIES request returns them:
# (measure, format string, language id, fore colour, back colour, font name, font size, font flags).
MEASURE_DISPLAY = [
    ("facts", "#,##0", 1033, 0, 16777215, "Arial", 10, 0),
    ("quantity", "#,##0.00", 1033, 0, 16777215, "Arial", 10, 0),
    ("revenue", "$#,##0.00", 1033, 0, 16777215, "Arial", 10, 1),
    ("avg_price", "$#,##0.00", 1033, 0, 16777215, "Arial", 10, 0),
    ("net_per_unit", "#,##0.0000", 1033, 255, 16777215, "Arial", 10, 2),
]


def measure_display(spark: SparkSession) -> DataFrame:
    schema = ("measure string, format_string string, language int, fore_color int, back_color int, "
              "font_name string, font_size int, font_flags int")
    return spark.createDataFrame(MEASURE_DISPLAY, schema)


def cell_properties(cells: DataFrame, keys: list[str], measures: list[str], display: DataFrame) -> DataFrame:
    """One row per (cell, measure) with its value, formatted value and display properties.

    Cells are unpivoted to (measure, value) and joined to the per-measure
    display spec, which has one row per measure and is broadcast.
    """
    long = cells.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        keys, measures, "measure", "value")
    j = long.join(F.broadcast(display), "measure", "left")
    decimals = F.when(F.col("format_string").endswith(".0000"), 4).when(
        F.col("format_string").contains(".00"), 2).otherwise(0)
    formatted = F.when(F.col("value").isNotNull(), F.concat(
        F.when(F.col("format_string").startswith("$"), F.lit("$")).otherwise(F.lit("")),
        F.format_number("value", 2)))
    formatted = F.when(decimals == 4, F.format_number("value", 4)).when(decimals == 0, F.format_number("value", 0)) \
        .otherwise(formatted)
    return j.select(*keys, "measure", "value", formatted.alias("formatted_value"), "format_string", "language",
                    "fore_color", "back_color", "font_name", "font_size", "font_flags")


# Named groups of segment members shown beside the real segments, as calculated members are.
SEGMENT_GROUPS = [
    ("Industrial", "AUTOMOBILE"), ("Industrial", "BUILDING"), ("Industrial", "MACHINERY"),
    ("Consumer", "FURNITURE"), ("Consumer", "HOUSEHOLD"),
]


def calculated_members(facts: DataFrame, level: str, groups: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """All, the real members of ``level``, and calculated members (named groups of members).

    Group measures are computed from the facts of their members, never from
    member averages (they combine the members' partial sums); a fact in two
    groups counts in both. ``groups`` maps (member_name, member).
    """
    cells = partial_measures(facts, [level])
    real = drilldown_from_partials(cells, level, measures).select(
        F.when(F.col("is_all"), "All").otherwise("Member").alias("member_type"),
        F.col(level).alias("member"), *measures)
    g = broadcast_small(groups.select(F.col("member_name"), F.col("member").alias("_m")))
    calc = (cells.join(g, F.col(level) == F.col("_m")).groupBy("member_name")
            .agg(*rollup_measures(measures))
            .select(F.lit("Calculated").alias("member_type"), F.col("member_name").alias("member"), *measures))
    return real.unionByName(calc)
