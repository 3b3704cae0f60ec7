"""Group artist IDs connected by shared names. Matching by name is ambiguous within a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starloom.functions.text import is_non_empty
from starloom.operators.components import component_roots
from starloom.operators.joins import lookup
from starloom.storage.work import stage


def build_identity_groups(catalog: DataFrame) -> DataFrame:
    """Return each artist ID with the minimum ID and size of its connected component.

    IDs that share a name are linked to that name's minimum ID rather than pairwise, so a common
    name such as "Various Artists" adds only one edge per ID.
    """
    aliases = catalog.select("artist_id", "artist_name").dropna(subset="artist_id")
    aliases = stage(aliases.distinct(), "aliases")
    named_artists = aliases.filter(is_non_empty(col("artist_name")))
    shared_names = (
        named_artists.groupBy("artist_name")
        .agg(F.min("artist_id").alias("lowest_id"), count("*").alias("ids"))
        .filter(col("ids") > 1)
    )
    edges = lookup(named_artists, shared_names, ["artist_name"]).select(
        "artist_id", "lowest_id"
    )
    members = component_roots(edges).toDF("artist_id", "group_id")

    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    roots = group_sizes.withColumn("artist_id", col("group_id"))
    components = lookup(members, group_sizes, ["group_id"]).unionByName(roots)
    return (
        aliases.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .select(
            "artist_id",
            coalesce("group_id", "artist_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
