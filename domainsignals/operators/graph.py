"""The shared-hosting graph: names linked through the IPv4 addresses they resolve to.

The graph is kept bipartite, as ``(key, ip)`` edges between lower-cased names and
addresses, and every step aggregates per address and then per name. No step pairs up
the names behind one address, so an address shared by a third of all names costs one
aggregate, not the square of its names. Iterations cut their lineage with ``checkpoint``
in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.functions.text import ascii_lower
from domainsignals.operators import components
from domainsignals.operators.analytics import a_records
from domainsignals.session import Scratch, checkpointed

TOLERANCE = 1e-7  # scores have settled when averaging once more changes none by more


def address_edges(dns_records: DataFrame) -> DataFrame:
    """Distinct ``(key, ip)`` pairs of A records with a dotted-quad value."""
    return a_records(dns_records).select("key", "ip").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(key, cluster_id, size)``: each name's component, named by its smallest name.

    Every name of an address is linked to the address's smallest name only.
    """
    first = edges.groupBy("ip").agg(F.min("key").alias("first"))
    component = components.connected_components(edges.join(first, "ip"), "key", "first").toDF("key", "cluster_id")
    labels = (edges.select("key").distinct().join(component, "key", "left")
              .withColumn("cluster_id", F.coalesce("cluster_id", "key")).transform(checkpointed))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select("key", "cluster_id", "size")


def propagate_verdicts(edges: DataFrame, labels: DataFrame, iterations: int | None = None,
                       tolerance: float = TOLERANCE) -> DataFrame:
    """Spread verdicts over shared addresses until the scores have settled.

    ``labels`` is ``(key, label)`` with label 1.0 malicious or 0.0 benign. In the settled state an
    address scores the mean of its names, an unlabelled name scores the mean of its addresses, and
    labelled names keep their label. ``settled_scores`` finds it, in at most ``iterations`` rounds if
    that is given. Names that no verdict reaches keep the mean label. Returns ``(key, labelled, label,
    score, shared_ips, labelled_neighbours)`` where ``shared_ips`` counts its addresses used by another
    name and ``labelled_neighbours`` sums, over its addresses, the other labelled names there.
    """
    edges = edges.transform(checkpointed)
    nodes = edges.select("key").distinct()
    prior = labels.agg(F.avg("label")).first()[0]
    prior = 0.5 if prior is None else float(prior)
    state = nodes.join(labels, "key", "left").select("key", "label").transform(checkpointed)
    placed = edges.join(state, "key").transform(checkpointed)
    free = placed.where("label is null").select("key", "ip")
    scores = settled_scores(placed, prior, iterations, tolerance)
    state = (state.join(free.join(scores, "ip").groupBy("key").agg(F.avg("s").alias("score")), "key", "left")
             .select("key", "label", F.coalesce("label", "score").alias("score")).transform(checkpointed))
    per_ip = edges.join(state, "key").groupBy("ip").agg(
        F.count(F.lit(1)).alias("names"), F.count("label").alias("labelled"))
    mine = (edges.join(per_ip, "ip").join(state.select("key", "label"), "key")
            .groupBy("key").agg(
                F.count(F.when(F.col("names") > 1, 1)).alias("shared_ips"),
                F.sum(F.col("labelled") - F.when(F.col("label").isNotNull(), 1).otherwise(0)).alias("labelled_neighbours")))
    return (state.join(mine, "key")
            .select("key", F.col("label").isNotNull().alias("labelled"), "label", "score",
                    "shared_ips", F.col("labelled_neighbours").cast("bigint").alias("labelled_neighbours")))


def settled_scores(placed: DataFrame, prior: float, iterations: int | None, tolerance: float) -> DataFrame:
    """``(ip, s)``: the settled score of every address, from edges ``(key, ip, label)``.

    The settled scores solve one linear equation per address: its score times its names equals the sum of
    their labels and of the means of those without a label. The matrix is symmetric, so conjugate gradients solve it,
    in far fewer rounds than repeated averaging. A name without a label and with one address only repeats that
    address's score, so it is left out. Where no label reaches, ``prior`` solves the equations from the start.
    The rounds end when averaging once more would change no score by more than ``tolerance``.
    """
    spark = placed.sparkSession
    scratch = Scratch(spark, "propagation")
    degree = placed.where("label is null").groupBy("key").agg(F.count(F.lit(1)).alias("degree")).where("degree > 1")
    linked = placed.where("label is null").join(degree, "key").select("key", "ip", "degree")
    # Laid out once by each end, so that a round moves scores only.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_ip = linked.select("key", "ip").repartition(parts, "ip").transform(checkpointed)
    by_key = linked.repartition(parts, "key").transform(checkpointed)

    own = placed.groupBy("ip").agg(F.coalesce(F.sum("label"), F.lit(0.0)).alias("sum"), F.count("label").alias("labelled"))
    links = by_key.groupBy("ip").agg(F.count(F.lit(1)).alias("links"), F.sum(1 / F.col("degree")).alias("self"))
    addresses = scratch.keep(own.join(links, "ip", "left"))
    alone = addresses.where("links is null").select("ip", F.when(F.col("labelled") > 0, F.col("sum") / F.col("labelled")).otherwise(prior).alias("s"))
    rest = F.col("sum") - F.col("labelled") * prior
    names = F.col("labelled") + F.col("links")
    state = addresses.where("links is not null").select(
        "ip", names.alias("names"), (names - F.col("self")).alias("diagonal"), F.lit(prior).alias("s"), rest.alias("rest"),
        (rest / (names - F.col("self"))).alias("step"))

    done, correction = 0, F.col("rest") / F.col("diagonal")
    moved = addresses
    while iterations is None or done < iterations:
        means = by_ip.join(state.select("ip", "step"), "ip").groupBy("key").agg(F.avg("step").alias("mean"))
        around = by_key.join(means, "key").groupBy("ip").agg(F.sum("mean").alias("around"))
        before, moved = moved, scratch.keep(state.join(around, "ip").withColumn("pull", F.col("names") * F.col("step") - F.col("around")).drop("around"))
        if done:
            scratch.drop(before)
        size, along, cross, pull, largest = moved.agg(
            F.sum(correction * F.col("rest")), F.sum(F.col("step") * F.col("pull")), F.sum(correction * F.col("pull")),
            F.sum(F.col("pull") * F.col("pull") / F.col("diagonal")), F.max(F.abs(correction))).first()
        if not largest or largest <= tolerance or along <= 0:
            state = moved
            break
        length = size / along
        turn = max(size - 2 * length * cross + length * length * pull, 0.0) / size
        rest = F.col("rest") - length * F.col("pull")
        state = moved.select("ip", "names", "diagonal", (F.col("s") + length * F.col("step")).alias("s"), rest.alias("rest"),
                             (rest / F.col("diagonal") + turn * F.col("step")).alias("step"))
        done += 1
    return alone.union(state.select("ip", "s"))


def verdict_labels(verdicts: DataFrame) -> DataFrame:
    """Latest verdict per lower-cased name as ``(key, label)``."""
    latest = F.max(F.struct("labeled_at", "verdict_id", "malicious")).alias("v")
    return (verdicts.groupBy(ascii_lower(F.col("domain")).alias("key")).agg(latest)
            .select("key", F.col("v.malicious").cast("double").alias("label")))
