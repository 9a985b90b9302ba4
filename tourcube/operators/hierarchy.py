"""Traverse territory hierarchies, which may have arbitrary depth, dangling parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.scratch import checkpoint_rows


def with_leaf_flag(territories: DataFrame) -> DataFrame:
    """Return each `territory_code` with `is_leaf`, true if no row references it as a parent."""
    parents = territories.selectExpr(
        "parent_code AS territory_code", "true AS is_parent"
    )
    flagged = territories.join(parents.distinct(), "territory_code", "left")
    return flagged.selectExpr("territory_code", "is_parent IS NULL AS is_leaf")


def build_transitive_closure(territories: DataFrame) -> DataFrame:
    """Pair each territory with every existing `ancestor_code`, including itself, and its `distance`.

    Uses path doubling: in each iteration, a descendant exactly `depth` levels below a territory
    inherits all of its known ancestors. Only the shortest distance per pair is kept, so the loop
    terminates on cycles. Work scales with the output size, and the number of iterations is
    logarithmic in the hierarchy depth.
    """
    known_codes = territories.selectExpr("territory_code AS ancestor_code")
    parents = territories.selectExpr(
        "territory_code", "parent_code AS ancestor_code", "1 AS distance"
    ).join(known_codes, "ancestor_code", "left_semi")
    is_not_self = "territory_code <> ancestor_code"

    pairs, depth = parents.filter(is_not_self), 1
    while True:
        frontier = pairs.filter(F.col("distance") == depth).selectExpr(
            "territory_code", "ancestor_code AS via"
        )
        extensions = pairs.selectExpr(
            "territory_code AS via", "ancestor_code", f"distance + {depth} AS distance"
        )
        inherited = frontier.join(extensions, "via").drop("via").filter(is_not_self)
        pairs = checkpoint_rows(
            pairs.unionByName(inherited)
            .groupBy("territory_code", "ancestor_code")
            .agg(F.min("distance").alias("distance"))
        )
        depth *= 2
        if pairs.filter(F.col("distance") == depth).isEmpty():
            break

    self_pairs = territories.selectExpr(
        "territory_code", "territory_code AS ancestor_code", "0 AS distance"
    )
    return self_pairs.unionByName(pairs)
