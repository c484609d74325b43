"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes. If each prefix is extended by ``m - 1`` shingles, they share at least ``m`` (Wang, Li and
Feng, "Can we beat the prefix filtering?", 2012). ``m`` is chosen per document from the estimated
candidate cost, and a pair is verified only if its prefix overlap reaches the smaller ``m``.

Large groups are never expanded into all pairs. Identical sets are deduplicated first. When many
documents share a prefix shingle, each is compared with a single hub document. After that, only
documents in different components are joined, which skips no edge that could change a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.llm.chunks import CHUNK_BYTES, ChunkedCorpus, total_counts
from skylift.llm.components import connected_components
from skylift.llm.corpus import DOCUMENTS
from skylift.llm.shingles import PROFILE_SCHEMA, PrefixSteps, build_shingle_sets
from skylift.llm.tasks import annotate
from skylift.operators.joins import broadcast_if_small, join_lookup
from skylift.session import materialize
from skylift.sources.tables import read_table

TILE_SIZE = 2048


@dataclass(frozen=True)
class _PrefixFilterJoin:
    """A prefix-filter similarity join producing verified edges with columns ``doc`` and ``other``.

    ``profiles`` has one row per document. ``sets`` has one row per distinct shingle set that could
    match another, represented by its lowest document ID. ``texts`` holds the representatives' text.
    """

    profiles: DataFrame
    sets: DataFrame
    texts: DataFrame
    width: int
    percent: int

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, percent: int, chunk_bytes: int
    ) -> _PrefixFilterJoin:
        """Count shingle frequencies, select each document's prefix, and deduplicate the sets."""
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )
        chunks = ChunkedCorpus.of(docs, chunk_bytes)
        steps = PrefixSteps(width, percent, chunks.count)
        frequencies = chunks.exchange(steps.count_shingles, total_counts)
        profiles = materialize(chunks.map(steps.profile, PROFILE_SCHEMA, frequencies))

        eligible = profiles.filter("size(prefix) > 0 AND doc_id IS NOT NULL")
        set_aggs = [
            F.first(name).alias(name)
            for name in ("size", "matches", "unique", "prefix")
        ]
        sets = materialize(
            eligible.groupBy("digest").agg(F.min("doc_id").alias("doc"), *set_aggs)
        )
        ids = broadcast_if_small(sets.selectExpr("doc AS doc_id"), sets.count())
        texts = materialize(
            docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
        )
        return cls(
            profiles.select("doc_id", "size", "digest"), sets, texts, width, percent
        )

    def members(self, labels: DataFrame, column: str) -> DataFrame:
        """Label each document with its set's value of ``column``, defaulting to its own ID."""
        return join_lookup(
            self.profiles, labels.select("digest", column), ["digest"]
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            f"IF(doc_id IS NULL, NULL, coalesce({column}, doc_id)) AS {column}",
        )

    def suffices(self, overlap: str, size_sum: str) -> str:
        """Build a SQL predicate for the Jaccard threshold from two sets' overlap and summed sizes."""
        return f"{100 + self.percent}L * ({overlap}) >= {self.percent}L * ({size_sum})"

    def entries(self, sets: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one posting per possible first match; ``rest`` counts it and all later shingles."""
        exploded = sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
        rest_expr = "size - unique - place AS rest"
        postings = exploded.selectExpr(
            "shingle", "doc", "size", rest_expr, *extra_columns
        )
        return postings.filter(f"100 * rest >= {self.percent} * size")

    def hub_candidates(self, postings: DataFrame, crowded: int) -> DataFrame:
        """Pair each document with its most frequent hub in posting lists of size >= ``crowded``."""
        hub_expr = "max(struct(rest / size AS share, doc, size, rest))"
        hubs = postings.groupBy("shingle").agg(
            F.expr(f"{hub_expr} AS y"), F.expr("count(*) AS n")
        )
        pairs = join_lookup(
            postings, hubs.filter(f"n >= {crowded}"), ["shingle"], "inner"
        )
        counts = (
            self._first_matches(pairs.filter("doc != y.doc"))
            .groupBy("doc", "other")
            .count()
        )
        return counts.groupBy("doc").agg(
            F.expr("max(struct(count, other)).other AS other")
        )

    def open_candidates(self, postings: DataFrame, tile: int) -> DataFrame:
        """Return all candidate pairs whose documents are currently in different components.

        Every such pair has a document outside its posting list's largest component, so only those
        documents are joined to the list. Long lists are split into square tiles to spread the work
        across tasks.
        """
        component_stats = postings.groupBy("shingle", "component").agg(
            F.expr("count(*) AS n"), F.expr("min(size) AS smallest")
        )
        list_stats = component_stats.groupBy("shingle").agg(
            F.expr("max(struct(n, component)).component AS largest"),
            F.expr("min(smallest) AS smallest"),
            F.expr(f"ceil((sum(n) - max(n)) / {tile}) AS tiles_down"),
            F.expr(f"ceil(sum(n) / {tile}) AS tiles_across"),
        )
        eligible = join_lookup(
            postings, list_stats.filter("tiles_down > 0"), ["shingle"], "inner"
        )
        eligible = materialize(
            eligible.filter(self.suffices("rest", "size + smallest"))
        )
        outside_largest = eligible.filter("component != largest").selectExpr(
            *postings.columns,
            "largest",
            "pmod(hash(doc), tiles_down) AS down",
            "explode(sequence(0, tiles_across - 1)) AS across",
        )
        all_postings = eligible.selectExpr(
            "shingle",
            "struct(doc, size, rest, component) AS y",
            "explode(sequence(0, tiles_down - 1)) AS down",
            "pmod(hash(doc), tiles_across) AS across",
        )
        pairs = outside_largest.join(
            all_postings, ["shingle", "down", "across"]
        ).filter("component != y.component AND (y.component = largest OR doc > y.doc)")
        canonical_pair = "greatest(doc, other) AS doc", "least(doc, other) AS other"
        return self._first_matches(pairs).selectExpr(*canonical_pair).distinct()

    def _first_matches(self, pairs: DataFrame) -> DataFrame:
        """Apply the positional filter: keep (posting, ``y``) pairs with enough shingles remaining."""
        filtered = pairs.filter(self.suffices("least(rest, y.rest)", "size + y.size"))
        return filtered.selectExpr("doc", "y.doc AS other")

    def _with_enough_matches(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose extended prefixes overlap by at least the smaller ``matches`` value."""
        for side in ("doc", "other"):
            columns = f"doc AS {side}", f"struct(prefix, matches) AS of_{side}"
            prefixes = self.sets.selectExpr(*columns)
            pairs = join_lookup(pairs, prefixes, [side], "inner")
        overlap = "size(array_intersect(of_doc.prefix, of_other.prefix))"
        filtered = pairs.filter(f"{overlap} >= least(of_doc.matches, of_other.matches)")
        return filtered.select("doc", "other")

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Keep pairs meeting the Jaccard threshold, re-shingling only if prefix overlap suffices."""
        pairs = candidates = materialize(self._with_enough_matches(candidates))
        n_pairs, width = candidates.count(), self.width

        def compute_shingles(texts: pa.Array) -> list[pa.Array]:
            hashes, offsets = build_shingle_sets(texts, width)
            return [pa.ListArray.from_arrays(offsets, hashes.view(np.int64))]

        # Join the side that may contain hubs last, when rows are wide enough for skew detection.
        for side in ("doc", "other"):
            ids = broadcast_if_small(
                candidates.selectExpr(f"{side} AS doc_id").distinct(), n_pairs
            )
            texts = self.texts.join(ids, "doc_id", "left_semi")
            sets = annotate(texts, f"{side}_set array<long>", compute_shingles)
            sets = sets.selectExpr(f"doc_id AS {side}", f"{side}_set")
            pairs = join_lookup(pairs.hint("merge"), sets, [side], "inner")
        overlap = "size(array_intersect(doc_set, other_set))"
        similar = pairs.filter(
            self.suffices(overlap, "size(doc_set) + size(other_set)")
        )
        return similar.select("doc", "other")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_lookup(df, components.selectExpr("node AS doc", "root"), ["doc"])
    return labelled.withColumn("component", F.coalesce("root", "doc")).drop("root")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    crowded: int = 8,
    tile: int = TILE_SIZE,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Group documents connected by a shingle Jaccard similarity of at least ``percent``.

    Text is tokenised on ASCII whitespace, with ASCII letters lowercased. A text shorter than
    ``shingle_words`` is a single shingle. Shingles are compared by 64-bit hash. Posting lists with
    at least ``crowded`` documents get a hub, and lists are joined in ``tile`` by ``tile`` blocks.
    ``crowded``, ``tile`` and ``chunk_bytes`` do not affect the result.

    Returns one row per input row, with only ``doc_id``, ``n_shingles`` and ``component_id`` (the
    lowest ID in the connected component). Rows with a null ID, null text or no words match nothing.
    Rows with the same ID belong to the same component.
    """
    join = _PrefixFilterJoin.of(docs, shingle_words, percent, chunk_bytes)
    hub_pairs = join.hub_candidates(join.entries(join.sets), crowded)
    seeds = connected_components(join.verified(hub_pairs))
    postings = join.entries(_with_component(join.sets, seeds), "component")
    components = connected_components(
        seeds.union(join.verified(join.open_candidates(postings, tile)))
    )
    members = join.members(
        _with_component(join.sets.select("digest", "doc"), components), "component"
    )
    return members.withColumnRenamed("component", "component_id")


def find_near_duplicate_links(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct shingle sets, and each document's set membership.

    Each edge connects two representatives, with ``doc > other``. The membership has ``doc_id``,
    ``n_shingles`` and ``representative``. Nulls, empty text and duplicate IDs are handled as in
    ``find_near_duplicate_groups``, which is far cheaper on large groups because it doesn't
    enumerate their edges.
    """
    join = _PrefixFilterJoin.of(docs, shingle_words, percent, chunk_bytes)
    singletons = join.sets.selectExpr("*", "doc AS component", "doc AS representative")
    edges = join.verified(
        join.open_candidates(join.entries(singletons, "component"), TILE_SIZE)
    )
    return edges, join.members(singletons, "representative")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the representative of each group from ``find_near_duplicate_groups``, with all columns.

    Rows with the same ID and text are deduplicated, and rows with a null ID are all kept. Unless an
    ID is duplicated, the text is read once, and shuffled only if there are too many IDs to drop for
    a broadcast join.
    """
    by_id = groups.dropna().groupBy("doc_id")
    id_stats = by_id.agg(
        F.expr("min(component_id) = doc_id AS leads"), F.expr("count(*) AS rows")
    )
    affected = materialize(id_stats.filter("NOT leads OR rows > 1"))
    n_affected, n_duplicated = affected.selectExpr(
        "count(*)", "count_if(leads)"
    ).first()
    affected_ids = broadcast_if_small(affected.select("doc_id"), n_affected)
    unaffected = docs.join(affected_ids, "doc_id", "left_anti")
    if not n_duplicated:
        return unaffected
    duplicated_ids = broadcast_if_small(
        affected.filter("leads").select("doc_id"), n_duplicated
    )
    duplicates = docs.join(duplicated_ids, "doc_id", "left_semi")
    return unaffected.union(duplicates.dropDuplicates(["doc_id", "text"]))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return find_near_duplicate_groups(docs, shingle_words=3, percent=90)
