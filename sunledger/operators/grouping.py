"""Group the site ids that refer to the same physical place."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    struct,
    xxhash64,
)

from sunledger.functions.text import normalize_name
from sunledger.operators.catalog import get_catalogued_series, get_referenced_series
from sunledger.sources.folders import materialize


def assign_site_groups(sites: DataFrame, installations: DataFrame) -> DataFrame:
    """Group the sites that are transitively linked by a shared name, file id or installation."""

    def build_links(df: DataFrame, link_type: str, value: Column) -> DataFrame:
        link = concat(lit(f"{link_type}:"), value)
        return df.select(col("site_id").alias("node"), link.alias("link")).dropna()

    referenced_series = get_referenced_series(installations).join(
        sites, "site_id", "left_semi"
    )
    memberships = (
        build_links(sites, "name", nullif(normalize_name("site_name"), lit("")))
        .unionByName(build_links(get_catalogued_series(sites), "file", col("file_id")))
        .unionByName(
            build_links(referenced_series, "installation", col("installation_id"))
        )
    )
    components = connected_components(memberships).withColumnRenamed("node", "site_id")
    labelled = sites.join(components, "site_id", "left").select(
        "site_id", coalesce("label", "site_id").alias("label")
    )
    groups = labelled.groupBy("label").agg(
        F.min("site_id").alias("group_id"), count("*").alias("n_sites")
    )
    return labelled.join(groups, "label").drop("label")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign the same ``label`` to all nodes connected by shared links in ``node, link`` rows.

    Each iteration contracts every node into its neighbour with the lowest hash, using a new seed
    each time. This shrinks both path and star graphs by a constant factor, so the iteration count
    is logarithmic in the size of the largest component. Nodes that share no link are omitted.
    """
    label_mappings = []
    shared_links = _find_shared_links(memberships, seed=0)
    while not label_mappings or not shared_links.isEmpty():
        mapping = shared_links.groupBy("node").agg(
            F.min("leader")["node"].alias("label")
        )
        label_mappings.append(mapping)
        contracted = shared_links.join(mapping, "node").select(
            col("label").alias("node"), "link"
        )
        shared_links = _find_shared_links(contracted, seed=len(label_mappings))

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.toDF("label", "final")
        labels = mapping.join(final_labels, "label", "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    return labels


def _find_shared_links(memberships: DataFrame, seed: int) -> DataFrame:
    """Return memberships of multi-node links, with each link's lowest-hash node as ``leader``."""
    distinct_memberships = memberships.distinct()
    priority = struct(xxhash64(lit(seed), "node").alias("hash"), "node")
    leaders = (
        distinct_memberships.groupBy("link")
        .agg(F.min(priority).alias("leader"), count("*").alias("n_nodes"))
        .filter(col("n_nodes") > 1)
    )
    return materialize(
        distinct_memberships.join(leaders, "link").select("node", "link", "leader")
    )
