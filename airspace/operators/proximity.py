"""Close approaches between aircraft of one snapshot, and the clusters they link.

Pairs are found with a grid join, never by pairing every aircraft of a snapshot: positions are
mapped to Earth-centred coordinates in metres (straight-line distance never exceeds
great-circle distance) and barometric altitude, bucketed into cells several times larger than
the limits, and each state probes only the neighbouring cells its limit reaches. Each probe is
an equi-join key, so the work spreads by (snapshot, cell).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.functions.checks import finite
from airspace.functions.geo import haversine_m, unit_xyz
from airspace.operators.history import distinct_states, positioned_col
from airspace.sources.tables import ensure_checkpoint_dir

# Close approach: within five nautical miles horizontally and 300 metres vertically.
HORIZONTAL_LIMIT_M = 9260.0
VERTICAL_LIMIT_M = 300.0
# Cells are this many times the limit, so a state probes at most one neighbour per axis.
CELL_FACTOR = 4


def _axis_probes(v: Column, cell: float, limit: float) -> tuple[Column, Column]:
    """Own cell index and the offsets (0, and -1 / +1 near an edge) a state must probe."""
    idx = F.floor(v / cell)
    low = v - idx * cell
    offsets = F.array_compact(
        F.array(F.lit(0), F.when(low < limit, F.lit(-1)), F.when(cell - low < limit, F.lit(1)))
    )
    return idx, offsets


def close_approach_pairs(
    states: DataFrame,
    horizontal_m: float = HORIZONTAL_LIMIT_M,
    vertical_m: float = VERTICAL_LIMIT_M,
) -> DataFrame:
    """Pairs (pos_a < pos_b) of distinct aircraft in one snapshot closer than both limits."""
    cand = distinct_states(states.where(positioned_col() & finite(F.col("baroAltitude"))))
    x, y, z = unit_xyz(F.col("latitude"), F.col("longitude"))
    c, a = horizontal_m * CELL_FACTOR, vertical_m * CELL_FACTOR
    axes = [(x, c, horizontal_m), (y, c, horizontal_m), (z, c, horizontal_m), (F.col("baroAltitude"), a, vertical_m)]
    probed = [_axis_probes(v, cell, lim) for v, cell, lim in axes]
    base = cand.select(
        "snapshot_id",
        "pos",
        "icao24",
        "latitude",
        "longitude",
        F.col("baroAltitude").alias("alt"),
        *[p[0].alias(f"c{i}") for i, p in enumerate(probed)],
        *[p[1].alias(f"o{i}") for i, p in enumerate(probed)],
    )
    keys = F.flatten(
        F.transform(
            "o0",
            lambda d0: F.flatten(
                F.transform(
                    "o1",
                    lambda d1: F.flatten(
                        F.transform(
                            "o2",
                            lambda d2: F.transform(
                                "o3",
                                lambda d3: F.struct(
                                    (F.col("c0") + d0).alias("k0"),
                                    (F.col("c1") + d1).alias("k1"),
                                    (F.col("c2") + d2).alias("k2"),
                                    (F.col("c3") + d3).alias("k3"),
                                ),
                            ),
                        )
                    ),
                )
            ),
        )
    )
    probes = base.select(
        "snapshot_id", "pos", "icao24", "latitude", "longitude", "alt", F.explode(keys).alias("k")
    ).select("snapshot_id", "pos", "icao24", "latitude", "longitude", "alt", "k.*")
    owners = base.select(
        "snapshot_id",
        "pos",
        "icao24",
        "latitude",
        "longitude",
        "alt",
        F.col("c0").alias("k0"),
        F.col("c1").alias("k1"),
        F.col("c2").alias("k2"),
        F.col("c3").alias("k3"),
    )
    l, r = probes.alias("a"), owners.alias("b")
    cond = [
        F.col("a.snapshot_id") == F.col("b.snapshot_id"),
        *[F.col(f"a.k{i}") == F.col(f"b.k{i}") for i in range(4)],
        F.col("a.pos") < F.col("b.pos"),
        F.col("a.icao24") != F.col("b.icao24"),
    ]
    joined = l.join(r, on=cond, how="inner")
    dist = haversine_m(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    dalt = F.abs(F.col("a.alt") - F.col("b.alt"))
    out = joined.select(
        F.col("a.snapshot_id").alias("snapshot_id"),
        F.col("a.pos").alias("pos_a"),
        F.col("b.pos").alias("pos_b"),
        F.col("a.icao24").alias("icao24_a"),
        F.col("b.icao24").alias("icao24_b"),
        dist.alias("distance_m"),
        dalt.alias("alt_diff_m"),
    )
    return out.where((F.col("distance_m") < horizontal_m) & (F.col("alt_diff_m") < vertical_m))


def connected_components(edges: DataFrame, group: str = "snapshot_id") -> DataFrame:
    """Clusters of ``(group, pos)`` nodes linked by edges ``(group, pos_a, pos_b)``.

    Min-label propagation: every node starts with its own ``pos`` as label and repeatedly takes
    the smallest label among itself and its neighbours, until no label changes; the number of
    rounds is bounded by the longest shortest path inside a cluster. Each round is a distributed
    join and aggregation; the labels are checkpointed every round to keep lineage short.

    Returns ``group, pos, cluster_pos`` (the smallest ``pos`` of the cluster) and ``cluster_size``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select(group, F.col("pos_a").alias("u"), F.col("pos_b").alias("v")).unionByName(
        edges.select(group, F.col("pos_b").alias("u"), F.col("pos_a").alias("v"))
    ).checkpoint(eager=True)
    labels = both.select(group, F.col("u").alias("pos")).distinct().withColumn("label", F.col("pos")).checkpoint(
        eager=True
    )
    while True:
        offers = both.join(labels.withColumnRenamed("pos", "u"), on=[group, "u"]).select(
            group, F.col("v").alias("pos"), "label"
        )
        updated = labels.unionByName(offers).groupBy(group, "pos").agg(F.min("label").alias("label"))
        step = (
            updated.join(labels.withColumnRenamed("label", "old"), on=[group, "pos"])
            .select(group, "pos", "label", (F.col("label") < F.col("old")).alias("moved"))
            .checkpoint(eager=True)
        )
        labels = step.select(group, "pos", "label")
        if step.where("moved").limit(1).count() == 0:
            break
    sizes = labels.groupBy(group, "label").agg(F.count("*").cast("long").alias("cluster_size"))
    return labels.join(sizes, on=[group, "label"]).select(
        group, F.col("pos").cast("int").alias("pos"), F.col("label").cast("int").alias("cluster_pos"), "cluster_size"
    )
