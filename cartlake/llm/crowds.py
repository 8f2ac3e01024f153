"""Prune skewed buckets in the Jaccard similarity join without losing matches.

Pages built from the same template share many segments but may all fall below the threshold. Comparing all pairs is
quadratic, so shingles are ranked by descending frequency for prefix filtering: in either set, the rank of the rarest
shared shingle is at least the size of the overlap (Bayardo et al., 2007). If that shingle is rare, the pair is compared
in the small bucket of sets containing it. Otherwise the pair shares only common shingles, and every rare shingle
lowers its similarity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartlake.operators.joins import lookup_join
from cartlake.workspace import Store


def prune_skewed_buckets(
    buckets: DataFrame,
    sets: DataFrame,
    threshold: tuple[int, int],
    max_probes: int,
    store: Store,
    *,
    every_pair: bool
) -> tuple[DataFrame, DataFrame]:
    """Prune buckets with more than `max_probes` probe rows. Return the new buckets and pairs already known to match.

    `buckets` is a materialized table of `leader`, `doc_id`, `is_seeker` (the probe flag) and `tied_to`. `sets` has
    `doc_id`, `size` and `segments`. `threshold` is the Jaccard threshold as (numerator, denominator).

    Matching members of a bucket that are not already connected still share a bucket in which at least one is a probe.
    Unless `every_pair` is set, members may be replaced by representatives, and the returned pairs (`a`, `b`) link
    each member to its representative.
    """
    probe_counts = buckets.groupBy("leader").agg(count_if("is_seeker").alias("seekers"))
    skewed_keys = store(
        probe_counts.where(col("seekers") > max_probes).select("leader")
    )
    empty_pairs = skewed_keys.limit(0).select(
        col("leader").alias("a"), col("leader").alias("b")
    )
    if skewed_keys.isEmpty():
        return buckets, empty_pairs

    members = lookup_join(buckets, skewed_keys, "leader", "left_semi")
    profiles = store(
        _build_set_profiles(
            sets.join(members.select("doc_id", "tied_to").distinct(), "doc_id"),
            threshold,
            max_probes,
        )
    )
    remaining = members.join(
        profiles.where("is_mostly_common").select("doc_id", "size", "core", "is_plain"),
        "doc_id",
    )
    remaining, pairs = (
        (remaining, empty_pairs)
        if every_pair
        else _collapse_to_representatives(store(remaining))
    )

    # Every relevant pair includes a probe and an `is_plain` member, so use the smaller group as the probe side.
    probe_side = remaining.groupBy("leader").agg(
        (count_if("is_plain") < count_if("is_seeker")).alias("plain_seek")
    )
    is_probe = when(col("plain_seek"), col("is_plain")).otherwise(col("is_seeker"))
    pruned = lookup_join(remaining, probe_side, "leader", "inner").withColumn(
        "is_seeker", is_probe
    )
    rare_buckets = profiles.withColumn("leader", explode("small_circles")).withColumn(
        "is_seeker", lit(True)
    )
    unskewed = lookup_join(buckets, skewed_keys, "leader", "left_anti")
    return (
        store(
            unskewed.union(pruned.select(unskewed.columns)).union(
                rare_buckets.select(unskewed.columns)
            )
        ),
        pairs,
    )


def _build_set_profiles(
    sets: DataFrame, threshold: tuple[int, int], frequency_cutoff: int
) -> DataFrame:
    """Compute each set's common-shingle digest (`core`) and the bucket keys of its rarest shingles (`small_circles`).

    To match on common shingles alone, both sets must be `is_mostly_common` and at least one must be `is_plain`,
    meaning it has enough common shingles to match another set with the same size and `core`.
    """
    numer, denom = threshold
    postings = sets.select(
        "doc_id", "tied_to", "size", explode(flatten("segments")).alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("frequency"),
        # Shingles that occur in the same documents, such as those from one passage, share a bucket.
        when(F.min("tied_to") < F.max("tied_to"), bit_xor(xxhash64("doc_id"))).alias(
            "holders"
        ),
    )
    shared_postings = lookup_join(
        postings, shingle_counts.where(col("frequency") > 1), "shingle", "inner"
    )
    is_common = col("frequency") > frequency_cutoff
    common_count = col("common")
    size = col("size")
    set_stats = shared_postings.groupBy("doc_id", "tied_to", "size").agg(
        count_if(is_common).alias("common"),
        bit_xor(when(is_common, col("shingle"))).alias("core"),
        collect_list(when(~is_common, struct("frequency", "shingle", "holders"))).alias(
            "rare"
        ),
    )
    prefix = F.filter(
        sort_array("rare", asc=False),
        lambda _, i: (common_count + i + 1) * denom >= size * numer,
    )
    return set_stats.select(
        "doc_id",
        "tied_to",
        "size",
        "core",
        (common_count * denom >= size * numer).alias("is_mostly_common"),
        (common_count * (denom + numer) >= 2 * size * numer).alias("is_plain"),
        array_distinct(array_compact(prefix["holders"])).alias("small_circles"),
    )


def _collapse_to_representatives(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the smallest of the `is_plain` members sharing a `core` as their representative, and pair the rest with it.

    The representative matches each of them, as well as any set they match on common shingles alone.
    """
    keys = ["leader", "core", "is_seeker"]
    eligible = members.where("is_plain")
    ineligible = members.where("NOT is_plain")
    representatives = eligible.groupBy(*keys).agg(
        F.min(struct("size", "doc_id", "tied_to", "is_plain")).alias("stand_in")
    )
    unlinked = lookup_join(eligible, representatives, keys, "inner").where(
        col("tied_to") != col("stand_in.tied_to")
    )
    pairs = unlinked.select(col("doc_id").alias("a"), col("stand_in.doc_id").alias("b"))
    return ineligible.unionByName(representatives.select(*keys, "stand_in.*")), pairs
