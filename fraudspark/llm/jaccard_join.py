"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, VLDB 2012).

Documents with the same shingle set form an equivalence *class*, identified by its smallest id (``node``). Classes
with the same size and prefix form a ``group``, which is indexed and filtered once for all its members. Each of a
group's prefix shingles has a *posting* with a size upper bound (``reach``): the size of the largest set that could
still meet the threshold if this is their first common shingle.

Candidate pairs are never materialised, because their number is quadratic in the size of a near-duplicate cluster.
Instead, sets are assigned to buckets (``party``), and the postings determine which buckets (``partner``) each set
is compared with. Comparisons run in bounded-size *tiles*, where group pairs are filtered, expanded and verified.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from fraudspark.llm.batches import map_groups
from fraudspark.llm.components import connected_components
from fraudspark.llm.shingle_sets import build_ordered_shingle_sets
from fraudspark.llm.tables import ROW_KEY, count_by_key, salted_join, checkpoint_step
from fraudspark.llm.tiles import EDGE_SCHEMA, link_tiles

SHINGLES_PER_BLOCK = 2**18
# Per-set overhead, in shingles. Limits a block to roughly a thousand sets.
SET_OVERHEAD = 256
HOSTS_PER_FAMILY = 8
LARGE_COMPONENT = 64


@dataclass(frozen=True)
class JaccardJoin:
    """An index for finding documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle yields a single
    shingle. A null text or one without words has an empty set and no edges. Rows that share a ``doc_id`` are one
    node. Rows with a null id join the class of an identical set that has an id, and are otherwise excluded from
    matching. Shingles are compared as 64-bit hashes. Other columns are ignored.
    """

    sets: DataFrame
    classes: DataFrame
    members: DataFrame
    postings: DataFrame
    percent: int
    block_size: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        block_size: int = SHINGLES_PER_BLOCK,
    ) -> "JaccardJoin":
        """Index ``docs``. Each task holds two blocks of about ``block_size`` shingles; this does not affect results."""
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must be from 1 to 100"
            )
        sets = build_ordered_shingle_sets(docs, shingle_words, percent)
        first_value_aggs = (
            first(name).alias(name) for name in ("size", "n_prefix", "shared")
        )
        classes = sets.filter("size > 0").groupBy("digest")
        classes = classes.agg(
            F.min(f"{ROW_KEY}.doc_id").alias("node"),
            count("*").alias("n_rows"),
            *first_value_aggs,
        )
        classes = checkpoint_step(
            classes.withColumn(
                "group", xxhash64("size", F.slice("shared", 1, "n_prefix"))
            )
        )

        postings = _build_shared_postings(_filter_linkable(classes), percent)
        # The blocking key (family) is the leader of a group's most frequent shingle, so near duplicates tend to share it.
        blocking_keys = postings.groupBy("group").agg(
            F.max(struct("n_rows", "leader"))["leader"].alias("family")
        )
        weight = (array_size("shared") + SET_OVERHEAD).alias("weight")
        members = checkpoint_step(
            _filter_linkable(classes)
            .select("node", "group", weight)
            .join(blocking_keys, "group")
        )
        return cls(
            sets,
            classes,
            members,
            postings.drop("n_rows", "leader"),
            percent,
            block_size,
        )

    def membership(self) -> DataFrame:
        """Return each row's ``row_key``, ``doc_id``, ``n_shingles`` and ``class_id`` (smallest id with the same set)."""
        return self._per_row(self.classes, "node", "class_id")

    def links(self) -> DataFrame:
        """Return one row per pair of similar classes: ``class_id``, ``other_id`` (the larger id) and ``jaccard``.

        A cluster of n near duplicates can produce O(n^2) edges. :meth:`components` avoids this cost.
        """
        members = self.members.withColumns(
            {"label": col("node"), "party": col("family")}
        )
        edges = self._meet(self._candidate_visits(members), spanning=False)
        endpoints = least("node", "other").alias("class_id"), greatest(
            "node", "other"
        ).alias("other_id")
        return edges.select(*endpoints, "jaccard").distinct()

    def components(self) -> DataFrame:
        """Return each row's ``row_key``, ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

        The first pass compares each set with a few pivots for its ``family``, connecting most near duplicates at
        linear cost. The second verifies every candidate pair still spanning two components, so the result is exact.
        """
        roots = connected_components(self._meet(self._family_visits(), spanning=True))
        large_components = count_by_key(
            roots, "root", at_least=LARGE_COMPONENT
        ).withColumnRenamed("root", "label")
        members = self.members.join(roots, "node", "left").withColumn(
            "label", coalesce("root", "node")
        )
        bucket = when(isnull("n_rows"), xxhash64("family")).otherwise(
            xxhash64("label", "n_rows")
        )
        members = checkpoint_step(
            salted_join(
                members, large_components, ["label"], ["node"], "left"
            ).withColumn("party", bucket)
        )

        cross_edges = checkpoint_step(
            self._meet(
                self._candidate_visits(members.drop("n_rows")), spanning=True
            ).drop("jaccard")
        )
        if cross_edges.count():
            roots = connected_components(cross_edges.union(roots))
        classes = self.classes.select("digest", "node", "n_rows").join(
            roots, "node", "left"
        )
        return self._per_row(
            checkpoint_step(classes), coalesce("root", "node"), "component_id"
        )

    def _per_row(
        self, classes: DataFrame, value_col: Column | str, output_col: str
    ) -> DataFrame:
        rows = self.sets.select(
            ROW_KEY, f"{ROW_KEY}.doc_id", col("size").alias("n_shingles"), "digest"
        )
        classes = classes.select("digest", "n_rows", value_col).toDF(
            "digest", "n_rows", output_col
        )
        non_empty_rows = salted_join(
            rows.filter("n_shingles > 0"), classes, ["digest"], [ROW_KEY]
        ).drop("n_rows")
        return non_empty_rows.unionByName(
            rows.filter("n_shingles = 0").withColumn(output_col, col("doc_id"))
        ).drop("digest")

    def _family_visits(self) -> DataFrame:
        """Pair each member with the pivots for its ``family``: the leader, plus a sample in case it matches poorly."""
        sample_bucket = pmod(xxhash64("node"), HOSTS_PER_FAMILY)
        sampled = self.members.groupBy("family", sample_bucket).agg(
            F.min("node").alias("node")
        )
        pivots = sampled.selectExpr(
            "explode(array(node, family)) AS node",
            "1 AS weight",
            "family",
            "true AS is_host",
        )
        probes = self.members.selectExpr("node", "weight", "family", "false AS is_host")
        bucket_exprs = (
            "xxhash64(family, is_host) AS party",
            "xxhash64(family, NOT is_host) AS partner",
        )
        return probes.union(pivots).selectExpr(
            "node", "node AS label", "weight", *bucket_exprs
        )

    def _candidate_visits(self, members: DataFrame) -> DataFrame:
        """Pair each member with every bucket where the prefix filter allows a match with a different label.

        For each shingle, a bucket is summarised by its minimum ``size`` and maximum ``reach``. If two sets satisfy
        each other's size bound, the smaller also satisfies its own, which prunes the many sets sharing only a passage.
        """
        label_ranges = members.groupBy("group", "party").agg(
            F.min("label").alias("low"), F.max("label").alias("high")
        )
        postings = checkpoint_step(self.postings.join(label_ranges, "group"))
        agg_exprs = (
            "min(size) size",
            "max(reach) reach",
            "min(low) low",
            "max(high) high",
            "count(*) n_rows",
        )
        bucket_stats = checkpoint_step(
            postings.groupBy("shingle", "party").agg(*map(expr, agg_exprs))
        )

        bucket_pairs = (
            bucket_stats.alias("a")
            .join(bucket_stats.filter("size <= reach").alias("b"), "shingle")
            .filter(
                "a.size <= b.reach AND b.size <= a.reach AND least(a.low, b.low) < greatest(a.high, b.high)"
            )
        )
        route_template = "struct({0}.party, {0}.n_rows, {1}.party partner, {1}.size smallest, {1}.reach largest)"
        symmetric_routes = array(
            expr(route_template.format("a", "b")), expr(route_template.format("b", "a"))
        )
        routes = checkpoint_step(
            bucket_pairs.select("shingle", inline(array_distinct(symmetric_routes)))
        )

        candidates = salted_join(postings, routes, ["shingle", "party"], ["group"])
        candidates = (
            candidates.filter("size <= largest AND smallest <= reach")
            .select("group", "party", "partner")
            .distinct()
        )
        return members.join(candidates, ["group", "party"])

    def _meet(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Split both sides of each bucket pair into blocks, compare all cross-side block pairs and return the edges."""
        assignments = checkpoint_step(
            assignments.select("node", "label", "weight", "party", "partner")
        )
        n_blocks = least(ceil(F.sum("weight") / self.block_size), count("*"))
        block_counts = assignments.groupBy("party", "partner").agg(
            count("*").alias("n_rows"), n_blocks.alias("n_blocks")
        )
        partner_counts = block_counts.selectExpr(
            "partner AS party", "party AS partner", "n_blocks AS n_opposite"
        )
        tile_members = salted_join(
            assignments,
            checkpoint_step(block_counts.join(partner_counts, ["party", "partner"])),
            ["party", "partner"],
            ["node"],
        )

        tile_members = tile_members.withColumn(
            "opposite", explode(sequence(lit(0), col("n_opposite") - 1))
        )
        block_ids = xxhash64("party", pmod(xxhash64("node"), "n_blocks")), xxhash64(
            "partner", "opposite"
        )
        tile_members = tile_members.select(
            xxhash64(least(*block_ids), greatest(*block_ids)).alias("tile"),
            "node",
            "label",
        )
        tiles = tile_members.distinct().join(
            _filter_linkable(self.classes).drop("digest", "n_rows"), "node"
        )
        return map_groups(
            tiles,
            ["tile", "group", "node"],
            partial(link_tiles, self.percent, spanning),
            EDGE_SCHEMA,
        )


def _filter_linkable(classes: DataFrame) -> DataFrame:
    return classes.filter("n_prefix > 0 AND node IS NOT NULL")


def _build_shared_postings(classes: DataFrame, percent: int) -> DataFrame:
    """Build checkpointed ``(shingle, group, size, reach)`` postings for shingles in more than one class's prefix.

    ``n_rows`` is the number of those classes, and ``leader`` is the one with the highest ``reach / size`` ratio.
    """
    prefix = F.slice("shared", 1, "n_prefix").alias("prefix")
    n_shared = array_size("shared").alias("n_shared")
    groups = classes.groupBy("group", "size", prefix, n_shared)
    groups = groups.agg(F.min("node").alias("head"), count("*").alias("n"))
    postings = groups.select(
        "group",
        "size",
        "n_shared",
        "head",
        "n",
        posexplode("prefix").alias("place", "shingle"),
    )
    max_match_size = expr(
        f"bigint(n_shared - place) * {100 + percent} div {percent} - size"
    )
    postings = checkpoint_step(
        postings.select(
            "shingle", "group", "size", max_match_size.alias("reach"), "head", "n"
        )
    )

    leader = F.min(struct(-col("reach") / col("size"), "head"))["head"].alias("leader")
    shared_shingles = checkpoint_step(
        postings.groupBy("shingle")
        .agg(F.sum("n").alias("n_rows"), leader)
        .filter("n_rows > 1")
    )
    return checkpoint_step(
        salted_join(postings.drop("head", "n"), shared_shingles, ["shingle"], ["group"])
    )
