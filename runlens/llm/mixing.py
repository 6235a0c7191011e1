"""Mix sources to target sizes by repeating or leaving out whole documents.

A source's target over its size is the number of copies each of its documents
should have on average. The fractional part is rounded by the pivotal method: two
documents trade words until one of them is fully in or fully out, and the other
goes on to the next. Each trade keeps their total, so a source ends within half a
document of its target. Small blocks of a source are settled side by side, and
what each leaves over meets in a tree of further blocks.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.storage import stored

# Documents, or left-over documents, that one task step settles in sequence.
BLOCK_ROWS = 32
# Words are traded in fractions of 2^-20.
UNIT = 1 << 20

WORDS = r"[^\x20\x09-\x0D]+"


def count_words(text: Column | str) -> Column:
    """Runs without ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_repeat: float) -> DataFrame:
    """(source, source_size, documents, target) for every source of ``sizes`` (source, size).

    Targets are proportional to ``weights`` (source, weight) and add up to ``share`` times all
    sizes. None exceeds ``max_repeat`` times its source; what is cut off goes to the others by
    weight. A source without a positive weight gets nothing.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    w = weights.groupBy(F.col("source").alias("name")).agg(F.max("weight").cast("double").alias("weight"))
    cap = F.col("source_size") * F.lit(float(max_repeat))
    everything = Window.partitionBy()
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    # One row per source. Sources fill up in order of cap over weight; the level is where the rest share what is left.
    level = F.when(F.col("weight") > 0, (F.col("wanted") - F.col("capped") + F.col("cap")) / F.col("open_weight"))
    return (totals.join(w, F.col("source").eqNullSafe(F.col("name")), "left")
            .withColumns({"weight": F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))})
            .withColumns({"cap": F.when(F.col("weight") > 0, cap).otherwise(0.0),
                          "wanted": F.sum("source_size").over(everything) * F.lit(float(share))})
            .withColumn("full_at", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(0.0))
            .withColumns({"capped": F.sum("cap").over(filled),
                          "open_weight": F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))})
            .withColumn("level", F.max(F.when(level <= F.col("full_at"), level)).over(everything))
            .select("source", "source_size", "documents",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _chance(doc_id: Column, *salt: int) -> Column:
    """A number in [0, 1) fixed by the document and the salt."""
    return F.pmod(F.xxhash64(doc_id, *map(F.lit, salt)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _trade(state: Column, new: Column, seed: int, level: int) -> Column:
    """Settle one of two documents: the one left over so far and the next."""
    left = state["left"]
    up = F.least(left["room"] - left["mass"], new["mass"])
    down = F.least(left["mass"], new["room"] - new["mass"])
    raised = _chance(new["doc_id"], seed, level) * (up + down) < down
    moved = F.when(raised, up).otherwise(-down)
    a = F.struct(left["doc_id"].alias("doc_id"), left["room"].alias("room"), (left["mass"] + moved).alias("mass"))
    b = F.struct(new["doc_id"].alias("doc_id"), new["room"].alias("room"), (new["mass"] - moved).alias("mass"))
    both = F.struct(a.alias("a"), b.alias("b"), state["settled"].alias("settled"))

    def next_state(x: Column) -> Column:
        done = (x["a"]["mass"] == 0) | (x["a"]["mass"] == x["a"]["room"])
        return F.struct(F.when(done, x["b"]).otherwise(x["a"]).alias("left"),
                        F.concat(x["settled"], F.array(F.when(done, x["a"]).otherwise(x["b"]))).alias("settled"))

    return F.transform(F.array(both), next_state)[0]


def _settle(rows: DataFrame, seed: int, level: int) -> DataFrame:
    """One level of the tree: each block of (source, block) settles all its documents but one."""
    unit = "struct<doc_id:bigint,room:bigint,mass:bigint>"
    units = F.transform(F.array_sort(F.collect_list(F.struct(
        F.xxhash64("doc_id", F.lit(seed)).alias("order"), "doc_id", "room", "mass"))),
        lambda x: F.struct(x["doc_id"].alias("doc_id"), x["room"].alias("room"), x["mass"].alias("mass")))
    return (rows.groupBy("source", "blocks", "block").agg(units.alias("units"))
            .select("source", "blocks", "block", F.aggregate(
                F.slice("units", 2, F.size("units")),
                F.struct(F.col("units")[0].cast(unit).alias("left"), F.array().cast(f"array<{unit}>").alias("settled")),
                lambda state, new: _trade(state, new, seed, level)).alias("state"))
            .select("source", "blocks", "block", "state.*"))


def plan_mix(sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeat: float = 2.0, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for each document of ``sizes`` (doc_id, source, size).

    ``copies`` is the target over the source's size, rounded down or up; ``seed`` fixes the outcome
    whatever the partitioning. Rows that repeat a doc_id within a source are one document as large as
    all of them, so they are taken or left together. Documents of size zero are rounded one by one.
    """
    units = stored(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mix-sizes")
    targets = stored(source_targets(units, weights, share, max_repeat), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (units.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("whole", F.floor(rate)).withColumn("part", rate - F.col("whole"))
            .withColumns({"room": F.col("size") * UNIT, "mass": F.round(F.col("part") * F.col("size") * UNIT).cast("long")}))
    rows = stored(rows.drop("name"), "mix-documents")
    open_rows = F.expr("mass > 0 and mass < room")
    blocks = F.ceil(F.col("documents") / BLOCK_ROWS)
    level = rows.where(open_rows).select("source", "doc_id", "room", "mass", blocks.alias("blocks"),
                                         F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), blocks).alias("block"))
    most = targets.agg(F.max("documents")).first()[0] or 0
    chosen = []
    depth, left = 0, -(-most // BLOCK_ROWS)
    while left:
        state = stored(_settle(level, seed, depth), "mix-level")
        chosen.append(state.select("source", F.explode("settled").alias("unit")).select(
            "source", "unit.doc_id", (F.col("unit.mass") > 0).alias("up")))
        last = F.col("blocks") == 1
        # the one document a source has left over goes to the nearer side
        chosen.append(state.where(last).select("source", "left.doc_id", F.expr("2 * left.mass >= left.room").alias("up")))
        above = F.ceil(F.col("blocks") / BLOCK_ROWS)
        level = state.where(~last).select("source", "left.*", above.alias("blocks"), F.pmod("block", above).alias("block"))
        depth, left = depth + 1, 0 if left == 1 else -(-left // BLOCK_ROWS)
    alone = _chance(F.col("doc_id"), seed, -2) < F.col("part")
    settled = rows.where(~open_rows).select("source", "doc_id", F.when(F.col("size") > 0, F.col("mass") > 0).otherwise(alone).alias("up"))
    for more in chosen:
        settled = settled.unionByName(more)
    settled = settled.select(F.col("source").alias("s"), F.col("doc_id").alias("d"), "up")
    same = F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s"))
    return rows.join(settled, same).select("doc_id", "source", "size", "source_size", "target",
                                           (F.col("whole") + F.col("up").cast("long")).alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words) of every document."""
    return docs.select("doc_id", "source", count_words("text").alias("size"))


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeat: float = 2.0,
                  seed: int = 17) -> DataFrame:
    """``docs`` with every document repeated or left out as ``plan_mix`` says."""
    plan = plan_mix(document_sizes(docs), weights, share, max_repeat, seed).where("copies > 0").select(
        F.col("doc_id").alias("d"), F.col("source").alias("s"), F.col("copies").cast("int").alias("copies"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s"))
    return (docs.join(plan, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources in order of name, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight"))
