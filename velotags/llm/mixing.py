"""Mix sources to target weights by pivotal dependent rounding.

Each source should fill its target number of words. A document of a source is
wanted ``target / source size`` times, a fraction. Its whole part is taken as
is; the rest is a probability. Documents of one source and alike in size are
then paired: words move at random from one to the other, without changing the
source's total, until one of the two probabilities is 0 or 1. Small groups of
documents do this side by side, each leaves one undecided document, and these
meet in the next level of the tree, down to one document per source and size
class. Those few are rounded from the longest to the shortest, each making up
for what the longer ones took too much or too little.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotags.llm.tables import stage

GROUP = 64  # documents that one step of the tree rounds together, on average


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    words = F.split(F.coalesce(F.col(text), F.lit("")), "[ \\t-\\r]+")
    return F.size(F.filter(words, lambda w: w != "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``sizes`` (one row per source: source, source_size) with each source's target.

    Sources in code-point order, null last, have the weights in turn and share
    the sum of all sizes. A target stops at ``most`` times its source's size,
    and the others share the excess by weight. The common words-per-weight
    level is the largest of those found by filling 0, 1, 2, ... sources first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
    full = F.col("source_size") * most
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
    target = F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _settle(state: Column, item: Column) -> Column:
    """One pairing: the undecided document of ``state`` meets the next ``item``.

    ``up`` and ``down`` are the words that the undecided one can gain from or
    lose to the other. Choosing them with probabilities in inverse proportion
    keeps every document's expected share.
    """

    def outcome(s: Column) -> Column:
        gains = s["draw"] * (s["up"] + s["down"]) < s["down"]
        # Who becomes whole: the undecided one if its own room is the smaller.
        first_whole = F.when(gains, s["room"] <= s["y_words"]).otherwise(s["x_words"] <= s["y_room"])
        moved = F.when(gains, -s["up"]).otherwise(s["down"])  # words that the item receives
        rest_y = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (s["y_words"] + moved) / s["y_size"]))
        rest_x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (s["x_words"] - moved) / s["x_size"]))
        won = F.when(first_whole & gains, s["x"]).when(~first_whole & ~gains, s["y"])
        return F.struct(
            F.when(first_whole, s["y"]).otherwise(s["x"]).alias("at"),
            F.when(first_whole, s["y_size"]).otherwise(s["x_size"]).alias("size"),
            F.when(first_whole, rest_y).otherwise(rest_x).alias("p"),
            F.when(won.isNotNull(), F.array_append(s["taken"], won)).otherwise(s["taken"]).alias("taken"),
        )

    x_words, y_words = state["p"] * state["size"], item["p"] * item["size"]
    room, y_room = state["size"] - x_words, item["size"] - y_words
    pair = F.struct(
        state["at"].alias("x"), state["size"].alias("x_size"), x_words.alias("x_words"), room.alias("room"),
        item["at"].alias("y"), item["size"].alias("y_size"), y_words.alias("y_words"), y_room.alias("y_room"),
        F.least(room, y_words).alias("up"), F.least(x_words, y_room).alias("down"),
        item["draw"].alias("draw"), state["taken"].alias("taken"),
    )
    return F.get(F.transform(F.array(pair), outcome), F.lit(0))


def _round_groups(items: DataFrame, level: int, seed: int) -> DataFrame:
    """One level of the tree: ``items`` with ``extra`` 0 or 1, or null and a new ``p`` if undecided."""
    count = F.count(F.lit(1)).alias("_n")
    classes = items.groupBy(F.col("source").alias("_source"), F.col("magnitude").alias("_magnitude")).agg(count)
    alike = F.col("source").eqNullSafe(F.col("_source")) & (F.col("magnitude") == F.col("_magnitude"))
    key = [F.col(c) for c in ("doc_id", "fingerprint", "unit")]
    group = F.pmod(F.xxhash64(*key, F.lit(seed), F.lit(level)), F.ceil(F.col("_n") / GROUP))
    member = F.struct("doc_id", "fingerprint", "unit", "size", "p")
    gathered = (
        items.join(F.broadcast(classes), alike)
        .groupBy("source", "magnitude", group.alias("_group"))
        .agg(F.sort_array(F.collect_list(member)).alias("_members"))
    )
    draws = F.transform(
        "_members",
        lambda m, i: F.struct(
            i.alias("at"),
            m["size"].cast("double").alias("size"),
            m["p"].alias("p"),
            _uniform(m["doc_id"], m["fingerprint"], m["unit"], F.lit(seed + 1), F.lit(level)).alias("draw"),
        ),
    )
    first = F.get("_draws", F.lit(0))
    start = F.struct(first["at"].alias("at"), first["size"].alias("size"), first["p"].alias("p"), F.array().cast("array<int>").alias("taken"))
    settled = gathered.withColumn("_draws", draws).withColumn(
        "_end", F.aggregate(F.slice("_draws", 2, F.greatest(F.size("_draws") - 1, F.lit(0))), start, _settle)
    )
    rows = settled.select("source", "magnitude", "_end", F.posexplode("_members").alias("_at", "_member"))
    undecided = F.col("_at") == F.col("_end.at")
    return rows.select(
        "source", "magnitude",
        "_member.doc_id", "_member.fingerprint", "_member.unit", "_member.size",
        F.when(undecided, F.col("_end.p")).alias("p"),
        F.when(~undecided, F.array_contains("_end.taken", F.col("_at")).cast("int")).alias("extra"),
    )


def _round_last(items: DataFrame) -> DataFrame:
    """Decide the last document of each size class, longest first, at most some forty a source."""
    member = F.struct("size", "doc_id", "fingerprint", "unit", "magnitude", "p")

    def decide(s: Column, m: Column) -> Column:
        wanted = s["owed"] + m["p"] * m["size"]
        take = (wanted > m["size"] / 2).cast("int")
        return F.struct((wanted - take * m["size"]).alias("owed"), F.array_append(s["extra"], take).alias("extra"))

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("extra"))
    gathered = items.groupBy("source").agg(F.sort_array(F.collect_list(member), asc=False).alias("_members"))
    decided = gathered.withColumn("_extra", F.aggregate("_members", start, decide, lambda s: s["extra"]))
    rows = decided.select("source", F.explode(F.arrays_zip("_members", "_extra")).alias("_m"))
    return rows.select("source", "_m._members.*", F.col("_m._extra").alias("extra"))


def plan_mix(docs: DataFrame, text: str = "text", seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, source and ``text``. Returns one row per row of
    ``docs``: doc_id, source, size, fingerprint (of the whole row), unit (1, 2,
    ... among equal rows), source_size, target and copies. A document without
    words is never taken. A source misses its target by about half of one of
    its shorter documents.
    The outcome depends on the rows and ``seed`` alone. Groups, and so tasks, stay
    small whatever the share of one source or one repeated row; only the list
    of sources is sorted in one task.
    """
    rows = docs.select("doc_id", "source", word_count(text).alias("size"), F.xxhash64(*docs.columns).alias("fingerprint"))
    counted = stage(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("rows")), "mix-sizes")
    sizes = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = stage(source_targets(sizes), "mix-targets")
    lookup = F.broadcast(targets.withColumnRenamed("source", "_source"))
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        counted.join(lookup, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("unit", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .select("source", "doc_id", "fingerprint", "unit", "size", (ratio - F.floor(ratio)).alias("p"))
        .withColumn("magnitude", F.length(F.bin("size")))
    )
    settled = units.where("p = 0").withColumn("extra", F.lit(0))
    items = units.where("p > 0")
    most = items.groupBy("source", "magnitude").count().agg(F.max("count")).first()[0] or 0
    level = 0
    while most > 0:
        done = stage(_round_groups(items, level, seed), "mix-level")
        settled = settled.unionByName(done.where("extra IS NOT NULL"))
        items = done.where("extra IS NULL").drop("extra")
        most = 0 if most <= GROUP else math.ceil(most / GROUP)
        level += 1
    settled = settled.unionByName(_round_last(items))
    copies = (F.floor(ratio) + F.col("extra")).cast("int")
    return settled.join(lookup, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "fingerprint", "unit", "source_size", "target", copies.alias("copies")
    )


def mix_documents(docs: DataFrame, text: str = "text", seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    plan = plan_mix(docs, text, seed).where("copies > 0")
    wanted = plan.groupBy(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_print")).agg(F.sum("copies").alias("_copies"))
    distinct = docs.withColumn("_fingerprint", F.xxhash64(*docs.columns)).dropDuplicates(["doc_id", "_fingerprint"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_fingerprint") == F.col("_print"))
    repeat = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return distinct.join(wanted, same).select(*docs.columns, repeat.alias("_copy")).drop("_copy")
