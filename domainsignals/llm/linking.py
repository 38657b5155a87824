"""Links similar items that share hash buckets, without pairing up whole groups.

Every item of a bucket is first compared with the bucket's most central item, the one with the
most company over all its buckets: the original in a group of edited copies. What is then still
apart is compared in rounds. In each, some items lead: they are compared with all items of their
buckets that belong to other components, and have then met everyone and leave. In buckets of up to
``SMALL`` items all lead at once; in larger ones the share of leaders grows ``GROWTH``-fold from a few in the
largest bucket to all items, and a bucket is done when its items are one component. So a large group is
joined by its first few leaders, and every pair of a bucket is in the end compared or in one
component: the components are those that comparing all pairs would give.

Heavily edited copies share buckets with their whole group and yet belong to nobody. Each item therefore has an
outline: its number of elements, and for each of ``64 * WORDS`` places whether an odd number of them hash to it. Two
outlines differ in no more places than the items have elements apart, so a pair whose outlines differ in too many
can't reach the threshold and is never formed. Only pairs that pass are compared element by element, and of these first
one for each item: what it joins needs no further comparison. So links grow with the items, not with the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsignals.llm.text import let
from domainsignals.operators.components import connected_components
from domainsignals.session import Scratch

GROWTH = 8
SMALL = 64
SLICE = 1000  # members of a bucket that one task compares with its leaders
WORDS = 8


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two columns of distinct items."""
    return let(F.size(F.array_intersect(a, b)), lambda common: common / (F.size(a) + F.size(b) - common))


def similar(pairs: DataFrame, items: DataFrame, threshold: float, scratch: Scratch, elements: Callable[[Column], Column]) -> DataFrame:
    """Those of the distinct ``pairs`` ``(a, b)`` whose items have at least this Jaccard similarity."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    items = scratch.keep(items.join(ids, "id", "left_semi"))
    both = F.struct(elements(F.col("items_a")).alias("a"), elements(F.col("items_b")).alias("b"))
    found = scratch.keep(pairs.join(items.toDF("a", "items_a"), "a").join(items.toDF("b", "items_b"), "b")
                         .where(let(both, lambda s: jaccard(s["a"], s["b"])) >= threshold).select("a", "b"))
    scratch.drop(items)
    return found


def joined(component: DataFrame | None, pairs: DataFrame, compare: Callable[[DataFrame], DataFrame], scratch: Scratch) -> DataFrame:
    """``(id, component)`` after joining the components of those ``pairs`` that ``compare`` leaves. It gets one pair for each
    item first, and then the pairs that are still in different components."""
    pairs = scratch.keep(pairs.distinct())
    todo = scratch.keep(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    for last in (False, True):
        found = compare(todo)
        if component is None or not found.isEmpty():
            links = found if component is None else component.toDF("a", "b").union(found)
            component = connected_components(links).toDF("id", "component")
        scratch.drop(todo, found)
        if not last:
            of = lambda side: component.toDF(side, f"of_{side}")
            todo = scratch.keep(pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
                                .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))
            if todo.isEmpty():
                break
    scratch.drop(pairs, todo)
    return component


def outlines(items: DataFrame) -> DataFrame:
    """``(id, n, bits)``: the number of elements of each item, and the parity of those at each place. An id that repeats
    has an outline for each of its rows."""
    rows = items.select("id", "items", F.monotonically_increasing_id().alias("row"))
    places = rows.select("id", "row", F.explode("items").alias("element"))
    places = places.select("id", "row", F.pmod(F.hash("element"), F.lit(64 * WORDS)).alias("place"))
    places = places.select("id", "row", F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, place & 63)").alias("bit"))
    words = [F.coalesce(F.bit_xor(F.when(F.col("word") == k, F.col("bit"))), F.lit(0)) for k in range(WORDS)]
    return places.groupBy("id", "row").agg(F.count(F.lit(1)).alias("n"), F.array(*words).alias("bits")).drop("row")


def may_resemble(n: str, bits: str, other_n: str, other_bits: str, threshold: float) -> Column:
    """Whether two outlines leave room for this similarity; never false for a pair that has it."""
    apart = sum((F.bit_count(F.get(bits, F.lit(k)).bitwiseXOR(F.get(other_bits, F.lit(k)))) for k in range(WORDS)), F.lit(0))
    most = (F.col(n) + F.col(other_n)) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return (F.abs(F.col(n) - F.col(other_n)) <= most) & (apart <= most)


def link(members: DataFrame, items_of: Callable[[DataFrame], DataFrame], threshold: float,
         elements: Callable[[Column], Column] = lambda items: items) -> DataFrame:
    """``(node, component)`` of every item linked to another.

    ``members`` has a row ``(id, bucket)`` for each bucket an item falls into, without repeats.
    ``items_of`` takes a table with column ``id`` and returns ``(id, items)`` for those ids, the
    sets to compare. It is asked once, for the items that share a bucket, and what it returns is read several
    times, mostly for a few ids. Where a set is larger than what it is made from, such as the shingles of a text,
    ``items`` can be the latter and ``elements`` make the set of distinct elements from it.
    """
    pair = (F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    scratch = Scratch(members.sparkSession, "linking")
    members = members.repartition("bucket")
    # Both sides of the join read the same columns, so the members are shuffled once.
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("lo"), F.max("id").alias("hi"))
    shared = scratch.keep(members.join(sizes.where("lo < hi").select("bucket", "size"), "bucket"))
    company = scratch.keep(shared.groupBy("id").agg(F.sum("size").alias("company")))
    items = items_of(company.select("id"))
    outline = scratch.keep(outlines(sets_of(items, elements)))
    compare = lambda pairs: similar(pairs, items, threshold, scratch, elements)

    central = scratch.keep(shared.select("id", "bucket").join(company, "id")
                           .groupBy("bucket").agg(F.max(F.struct("company", "id"))["id"].alias("leader")))
    met = shared.join(central, "bucket").where("id != leader").select(*pair).distinct()
    met = (met.join(outline.toDF("a", "n", "bits"), "a").join(outline.toDF("b", "other_n", "other_bits"), "b")
           .where(may_resemble("n", "bits", "other_n", "other_bits", threshold)).select("a", "b"))
    component = joined(None, met, compare, scratch)
    scratch.drop(central)

    placed, split = still_apart(shared, component, scratch)
    scratch.drop(shared)
    if split is None:
        return component.toDF("node", "component")
    apart = scratch.keep(without_loners(placed.join(split, "bucket").drop("component"), items, threshold, elements).join(outline, "id"))
    scratch.drop(placed, split, outline)
    largest, share = apart.agg(F.max("size")).first()[0] or 0, 1
    while share * GROWTH ** 2 <= largest:
        share *= GROWTH
    while share:
        placed, split = still_apart(apart, component, scratch)
        if split is None:
            break
        # An item leads in all its buckets at once; small buckets need no rounds.
        leads = (F.col("size") <= SMALL) | (F.pmod(F.xxhash64("id", F.lit("leads")), F.lit(share)) == 0)
        current = placed.join(split, "bucket").withColumn("leads", leads)
        component = joined(component, led_pairs(current, threshold).select(*pair), compare, scratch)
        done, apart = apart, scratch.keep(current.where(~F.col("leads")).drop("leads", "component"))
        scratch.drop(done, placed, split)
        share //= GROWTH
    scratch.drop(apart)
    return component.toDF("node", "component")


def sets_of(items: DataFrame, elements: Callable[[Column], Column]) -> DataFrame:
    """``(id, items)`` with the elements themselves."""
    return items.select("id", elements(F.col("items")).alias("items"))


def without_loners(apart: DataFrame, items: DataFrame, threshold: float, elements: Callable[[Column], Column]) -> DataFrame:
    """``apart`` without the items of buckets above ``SLICE`` that have too little in common with all others there.
    Two items can't have more in common than either shares with anyone."""
    crowd = apart.where(F.col("size") > SLICE).select("id").distinct()
    if crowd.isEmpty():
        return apart
    loners = common_elements(sets_of(items.join(crowd, "id", "left_semi"), elements)).where(F.col("common") < threshold * F.col("n")).select("id", F.lit(True).alias("loner"))
    return apart.join(loners, "id", "left").where((F.col("size") <= SLICE) | F.col("loner").isNull()).drop("loner")


def still_apart(rows: DataFrame, component: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` with their ``component``, and the buckets that hold several; None if there are none."""
    placed = scratch.keep(rows.join(component, "id", "left").withColumn("component", F.coalesce("component", "id")))
    split = scratch.keep(placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("bucket"))
    return placed, None if split.isEmpty() else split


def common_elements(items: DataFrame) -> DataFrame:
    """``(id, n, common)``: elements of each item, and those of them that another item has too."""
    alone = (items.select("id", F.explode("items").alias("element")).groupBy("element").agg(F.count(F.lit(1)).alias("times"), F.min("id").alias("id"))
             .where("times = 1").groupBy("id").agg(F.count(F.lit(1)).alias("alone")))
    n = F.size("items")
    return items.join(alone, "id", "left").select("id", n.alias("n"), (n - F.coalesce("alone", F.lit(0))).alias("common"))


def led_pairs(placed: DataFrame, threshold: float) -> DataFrame:
    """``(id, leader)`` for each leader of a bucket and each item there from another component that it can resemble.
    The members of a large bucket are dealt out in slices, and its leaders go to each of them."""
    slices = F.ceil(F.col("size") / SLICE).cast("int")
    leaders = placed.where("leads").select("bucket", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"),
                                           F.col("id").alias("leader"), F.col("component").alias("of"),
                                           F.col("n").alias("leader_n"), F.col("bits").alias("leader_bits"))
    return (placed.withColumn("slice", F.pmod(F.hash("id"), slices)).join(leaders, ["bucket", "slice"])
            .where("component != of and (not leads or id < leader)")
            .where(may_resemble("n", "bits", "leader_n", "leader_bits", threshold)))
