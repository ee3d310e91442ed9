"""Exact Jaccard similarity self-join on word shingles, using universe partitioning (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most H tokens, and hashing splits every set in a size band into the same segments. Probing a
segment proves at least one difference from every set it does not return, or two if the segment's one-deletion
neighbourhood is probed as well. Once the probes account for H + 1 differences, every similar set has been retrieved.

1. Deduplicate identical sets before the join.
2. Prune sets with more than H unique segments, which cannot be similar to any other set.
3. Build an inverted index of the remaining sets' segments and one-deletions, and choose the lookups with the shortest
   posting lists for each set. A posting list costs nothing if all its sets are too large to match.
4. Verify each set against a few of its candidates, which connects a cluster of near-duplicates in linear time.
5. Verify the remaining candidates, skipping pairs within the dominant component of their posting list.

Posting lists are never truncated, so the components are exact. Hashes are used only to generate candidates and count
shingles; every edge is verified against the actual words.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    mode,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)

from buyerlens.llm.arrays import (
    list_array,
    lengths_to_offsets,
    apply_text_kernel,
    offsets_to_segment_ids,
    iter_chunks,
    struct_array,
    sanitize_text,
)
from buyerlens.llm.components import connected_components, apply_component_labels
from buyerlens.llm.shingles import SizeBandPartitioning, build_hashed_sets
from buyerlens.llm.tables import (
    document_identity,
    null_safe_join,
    unused_column_name,
    with_struct_fields,
)
from buyerlens.llm.verification import (
    is_in_probe_block,
    to_spaced_node_id,
    verified_links,
    bitmap_word_index,
)
from buyerlens.support.bounded import bit_mask, prefilter_by_join_keys
from buyerlens.support.ranking import numbered
from buyerlens.support.scratch import Materializer, materialize, scratch_workspace

SHINGLE_WORDS = 5
DEFAULT_THRESHOLD = 0.8

_FULL_WORD_MIN_MEMBERS = 16
_SET_KEY = ["digest", "check"]
_POSTING_LIST_KEY = ["signature", "deletion"]
_PLACEMENT_TYPE = (
    "struct<band: long, at_home: boolean, distance: long, spare_steps: long>"
)


def _summarize_shingle_sets(
    texts: DataFrame, width: int, partitioning: SizeBandPartitioning
) -> DataFrame:
    """Return the 128-bit digest, size, smallest token and size band placements of each document's shingle set."""

    def summarize(chunk: pa.Array) -> pa.Array:
        sets = build_hashed_sets(chunk, width)
        digests = sets.digests()
        placements = partitioning.placements(sets.sizes)
        spare_steps = 2 * partitioning.segment_counts(placements.band) - (
            placements.probe_distance + 1
        )
        placement_structs = struct_array(
            band=placements.band,
            at_home=placements.at_home,
            distance=placements.distance,
            spare_steps=spare_steps,
        )
        return struct_array(
            digest=digests[:, 0],
            check=digests[:, 1],
            size=sets.sizes,
            smallest=np.append(sets.tokens.view(np.int64), 0)[sets.offsets[:-1]],
            placements=list_array(
                placement_structs,
                np.searchsorted(placements.row, np.arange(len(chunk) + 1)),
            ),
        )

    schema = f"digest long, check long, size long, smallest long, placements array<{_PLACEMENT_TYPE}>"
    return with_struct_fields(texts, apply_text_kernel(summarize, schema, "text")).drop(
        "text"
    )


def _count_unique_segments(
    texts: DataFrame, width: int, partitioning: SizeBandPartitioning
) -> DataFrame:
    """Count the non-empty segments that are unique to each ``owner`` (a set's digest XOR a band)."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"]):
                sets = build_hashed_sets(batch["text"][rows], width)
                placements = partitioning.placements(sets.sizes)
                segments = partitioning.segments(sets, placements.row, placements.band)
                non_empty = np.flatnonzero(np.bincount(segments.segment_of_token))
                owners = (sets.digests()[placements.row, 0] ^ placements.band)[
                    segments.placement[non_empty]
                ]
                yield pa.record_batch(
                    {"signature": segments.signature[non_empty], "owner": owners}
                )

    return (
        texts.select("text")
        .mapInArrow(compute_signatures, "signature long, owner long")
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )


def _assign_node_ids(sets: DataFrame, order: list[Column | str]) -> DataFrame:
    """Assign each set a ``node`` ID by size band, then by ``order``. Blocks are full for any partition count."""
    numbered_sets = numbered(
        sets.withColumn("all", lit(0)), "all", [length(F.bin("size")), *order], "number"
    )
    return numbered_sets.withColumn(
        "node", to_spaced_node_id(col("number"), col("size"))
    )


def _select_candidate_sets(members: DataFrame, private: DataFrame) -> DataFrame:
    """Return the distinct sets that may have a match, each with a representative ``doc`` and its unpruned placements.

    Similar sets usually share their smallest token, so ordering by it gives them nearby node IDs. Ties go to the set
    with the fewest unique segments.
    """
    placements = members.select(
        *_SET_KEY, "doc", "size", "smallest", explode("placements").alias("placement")
    )
    placements = placements.groupBy(*_SET_KEY, "size", "smallest", "placement").agg(
        F.min("doc").alias("doc")
    )
    candidate_sets = (
        placements.withColumn("owner", expr("digest ^ placement.band"))
        .join(private, "owner", "left")
        .fillna({"private": 0})
        .filter("private <= placement.distance")
        .groupBy(*_SET_KEY, "doc", "size", "smallest")
        .agg(
            collect_list("placement").alias("placements"),
            F.max("private").alias("private"),
        )
    )
    return _assign_node_ids(candidate_sets, ["smallest", "private", *_SET_KEY]).select(
        "node", *_SET_KEY, "doc", "size", "placements"
    )


def _max_partner_sizes(sets: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the ``largest`` size that a matching set can have for each node, capped at the node's own size.

    Tokens unique to a set are absent from every intersection but count towards every union. Most copies that are too
    heavily edited to match could therefore only be similar to a smaller set, and need no comparison with their cluster.
    """

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in iter_chunks(batch["text"])):
                tokens, offsets = build_hashed_sets(chunk["text"], width)
                yield pa.record_batch(
                    {
                        "token": tokens.view(np.int64),
                        "node": chunk["node"].take(offsets_to_segment_ids(offsets)),
                    }
                )

    unique_token_counts = (
        sets.select("node", "text")
        .mapInArrow(explode_tokens, "token long, node long")
        .groupBy("token")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    max_size_expr = f"least(size, (size - own) * {threshold.denominator} div {threshold.numerator} - own) AS largest"
    return sets.join(unique_token_counts, "node", "left").selectExpr(
        "node", max_size_expr
    )


def _build_shared_entries(
    sets: DataFrame, width: int, partitioning: SizeBandPartitioning
) -> DataFrame:
    """Return the segment and one-deletion entries that have a match, with their signature's two posting list lengths.

    A set is indexed (``listed``) in its home band if it can be the smaller set of a pair. Deletions never need to be
    matched against each other.
    """

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in iter_chunks(batch["text"])):
                rows = offsets_to_segment_ids(
                    lengths_to_offsets(chunk["placements"].value_lengths().to_numpy())
                )
                placements = pa.RecordBatch.from_struct_array(
                    chunk["placements"].flatten()
                ).drop_columns("distance")
                for name in ("node", "largest"):
                    placements = placements.append_column(name, chunk[name].take(rows))
                is_indexed = pc.and_(
                    placements["at_home"],
                    pc.equal(chunk["largest"], chunk["size"]).take(rows),
                )
                placements = placements.drop_columns("at_home").append_column(
                    "listed", is_indexed
                )
                segments = partitioning.segments(
                    build_hashed_sets(chunk["text"], width),
                    rows,
                    placements["band"].to_numpy(),
                )
                num_segments = len(segments.number)
                segment_ids = np.concatenate(
                    [np.arange(num_segments), segments.segment_of_token]
                )
                yield (
                    placements.take(segments.placement[segment_ids])
                    .append_column("segment", segments.number[segment_ids])
                    .append_column(
                        "deletion", np.arange(len(segment_ids)) >= num_segments
                    )
                    .append_column(
                        "signature",
                        segments.signature[segment_ids]
                        - np.pad(segments.tokens, (num_segments, 0)),
                    )
                )

    placement_schema = (
        "band long, spare_steps long, node long, largest long, listed boolean"
    )
    entries = sets.mapInArrow(
        generate_entries,
        f"{placement_schema}, segment long, deletion boolean, signature long",
    )
    posting_stats = entries.groupBy("signature").agg(
        expr("count_if(listed AND NOT deletion) AS wholes"),
        expr("count_if(listed AND deletion) AS deletions"),
        expr("min(largest) FILTER (WHERE listed) AS least_size"),
        expr("count(*) > 1 AND NOT every(deletion) AS shared"),
    )
    posting_stats = (
        posting_stats.filter("shared AND wholes + deletions > 0")
        .drop("shared")
        .hint("shuffle_hash")
    )
    return (
        null_safe_join(entries, posting_stats, ["signature"])
        .filter("least_size <= largest")
        .drop("least_size", "largest")
    )


def _allocate_lookups(entries: DataFrame) -> DataFrame:
    """Choose the posting lists that each ``probe`` looks up, using greedy allocation.

    Each segment has two steps: look up identical segments, then those with one token added or removed. A step costs the
    total length of its posting lists. The second step requires the first, so it is never priced lower. Steps with no
    row in ``entries`` are free, so each set takes all its steps except the ``spare_steps`` most expensive ones.
    """

    def build_lookup(step: int, in_deletions: bool, cost_expr: str):
        return struct(
            lit(step).alias("step"),
            lit(in_deletions).alias("deletion"),
            expr(cost_expr).alias("cost"),
        )

    lookups = when(col("deletion"), array(build_lookup(2, False, "wholes"))).otherwise(
        array(
            build_lookup(1, False, "wholes - int(listed)"),
            build_lookup(2, True, "deletions"),
        )
    )
    segment_window = Window.partitionBy("node", "band", "segment")
    step1_cost, step2_cost = (
        F.sum(when(col("step") == step, col("cost"))).over(segment_window)
        for step in (1, 2)
    )
    price_desc_window = Window.partitionBy("node", "band").orderBy(
        desc("price"), desc("step"), desc("segment")
    )
    return (
        entries.select(
            "node", "band", "spare_steps", "segment", "signature", inline(lookups)
        )
        .repartition("node")
        .withColumn(
            "price",
            when(col("step") == 1, step1_cost).otherwise(
                greatest(step1_cost, step2_cost)
            ),
        )
        .withColumn("dearer_steps", dense_rank().over(price_desc_window) - 1)
        .filter("dearer_steps >= spare_steps AND cost > 0")
        .select(col("node").alias("probe"), *_POSTING_LIST_KEY)
    )


def _packed(postings: DataFrame, *group_cols: str) -> DataFrame:
    return postings.groupBy(*group_cols, bitmap_word_index("node").alias("word")).agg(
        bit_or(bit_mask(col("node"))).alias("mask")
    )


def _word_density_rank() -> Column:
    """Rank bitmap words by bit count, capped so that all members of a large cluster pick its first dense word."""
    return shiftleft(
        least(bit_count("mask"), lit(_FULL_WORD_MIN_MEMBERS)).cast("long"), 56
    ) - col("word")


def _find_densest_words(postings: DataFrame) -> DataFrame:
    """Return each posting list's densest bitmap ``word``, its ``mask``, and whether there are more (``goes_on``)."""
    densest_word_aggs = (
        max_by(column, _word_density_rank()).alias(column)
        for column in ("word", "mask")
    )
    return (
        _packed(postings, *_POSTING_LIST_KEY)
        .groupBy(*_POSTING_LIST_KEY)
        .agg(*densest_word_aggs, (count("*") > 1).alias("goes_on"))
    )


def _generate_initial_candidates(lookups: DataFrame) -> DataFrame:
    """From the densest words of each probe's posting lists, select those in its own block and the densest overall."""
    words = lookups.groupBy("probe", "word").agg(bit_or("mask").alias("mask"))
    is_densest = _word_density_rank() == F.max(_word_density_rank()).over(
        Window.partitionBy("probe")
    )
    candidates = words.withColumn("wanted", is_in_probe_block() | is_densest).filter(
        "wanted"
    )
    return candidates.withColumns(
        {"probe_word": bitmap_word_index("probe"), "probe_mask": bit_mask(col("probe"))}
    )


def _find_unresolved_lists(
    lookups: DataFrame, postings: DataFrame, labels: DataFrame, store: Materializer
) -> DataFrame:
    """Return each unresolved posting list's probes and members, with its probes' most common component as ``main``."""
    lookups = lookups.filter(col("goes_on") | ~is_in_probe_block()).selectExpr(
        "probe AS node", *_POSTING_LIST_KEY, "true AS probes"
    )
    lookups = apply_component_labels(lookups, labels, "node", "label")
    label_counts = lookups.groupBy(*_POSTING_LIST_KEY, "label").count()
    main_labels = store(
        label_counts.groupBy(*_POSTING_LIST_KEY).agg(
            max_by("label", "count").alias("main")
        )
    )
    members = apply_component_labels(
        postings.join(main_labels, _POSTING_LIST_KEY), labels, "node", "label"
    ).withColumn("probes", lit(False))
    return store(lookups.join(main_labels, _POSTING_LIST_KEY).unionByName(members))


def _generate_remaining_candidates(
    unresolved: DataFrame, sets: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates from unresolved posting lists and their texts, excluding pairs within a main component.

    Node IDs are reassigned to co-locate each main component with its near misses, so fewer block pairs are compared.
    """
    active_nodes = unresolved.groupBy("node", "label").agg(
        mode("main", deterministic=True).alias("main")
    )
    active_nodes = active_nodes.join(
        sets.select("node", "size"), "node"
    ).withColumnRenamed("node", "old")
    id_mapping = store(
        _assign_node_ids(
            active_nodes, ["main", col("label") == col("main"), "old"]
        ).select("old", "node", "label")
    )
    unresolved = unresolved.withColumnRenamed("node", "old").join(
        id_mapping.drop("label"), "old"
    )

    join_keys = [*_POSTING_LIST_KEY, "in_main"]
    members = _packed(
        unresolved.filter("NOT probes").withColumn("in_main", expr("label = main")),
        *join_keys,
    )
    in_main_values = expr("explode(if(label = main, array(false), array(false, true)))")
    probes = _packed(
        unresolved.filter("probes").withColumn("in_main", in_main_values), *join_keys
    )
    candidates = probes.withColumnsRenamed(
        {"word": "probe_word", "mask": "probe_mask"}
    ).join(members, join_keys)
    return candidates, sets.withColumnRenamed("node", "old").join(id_mapping, "old")


def _assign_components(
    docs: DataFrame, width: int, threshold: float, key: str, text: str
) -> DataFrame:
    """Return each row's ``doc`` and ``size``, with its component's ``first`` document and smallest key."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle must have a word"
        )
    partitioning = SizeBandPartitioning(
        ratio := Fraction(threshold).limit_denominator(10**6)
    )
    texts = docs.select(
        document_identity(key, text).alias("doc"), sanitize_text(text).alias("text")
    )
    with scratch_workspace(docs.sparkSession, "jaccard") as store:
        members = store(_summarize_shingle_sets(texts, width, partitioning))
        nodes = store(
            _select_candidate_sets(
                members, store(_count_unique_segments(texts, width, partitioning))
            )
        )
        candidate_texts = prefilter_by_join_keys(
            texts.withColumn("mark", xxhash64("doc")),
            nodes.select(xxhash64("doc").alias("mark")),
        )
        sets = store(
            candidate_texts.distinct()
            .join(nodes, "doc")
            .select("node", "size", "placements", "text")
        )

        size_limits = store(_max_partner_sizes(sets, width, ratio))
        entries = store(
            _build_shared_entries(sets.join(size_limits, "node"), width, partitioning)
        )
        postings = entries.filter("listed").select("node", *_POSTING_LIST_KEY)
        lookups = store(
            null_safe_join(
                _allocate_lookups(entries),
                _find_densest_words(postings),
                _POSTING_LIST_KEY,
            )
        )
        candidates = _generate_initial_candidates(lookups)
        edges = verified_links(
            candidates,
            sets.withColumn("label", col("node")),
            width,
            ratio,
            both_ways=True,
        )
        labels = connected_components(store(edges), store)

        candidates, active_sets = _generate_remaining_candidates(
            _find_unresolved_lists(lookups, postings, labels, store), sets, store
        )
        edges = verified_links(candidates, active_sets, width, ratio, both_ways=False)
        merged_labels = connected_components(store(edges), store)

        set_labels = apply_component_labels(
            apply_component_labels(nodes, labels, "node", "label"),
            merged_labels,
            "label",
            "label",
        ).select(*_SET_KEY, "label")
        # Unlabelled sets are grouped only with their exact duplicates, and empty sets are grouped by document.
        fallback_key = when(
            col("label").isNull(),
            struct(*_SET_KEY, when(col("size") == 0, col("doc")).alias("doc")),
        )
        doc_labels = store(
            members.join(set_labels, _SET_KEY, "left").select(
                "doc", "size", "label", fallback_key.alias("own")
            )
        )
        representatives = doc_labels.groupBy("label", "own").agg(
            F.min("doc").alias("first"), F.min("doc.key").alias("component_id")
        )
        return materialize(
            null_safe_join(doc_labels, representatives, ["label", "own"]).drop(
                "label", "own"
            ),
            "groups",
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_THRESHOLD,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``component_id``, the smallest key in its connected component.

    Texts are split into words on ASCII whitespace, with A to Z lower-cased. A document's set consists of its distinct
    shingles of ``width`` words, or the whole word sequence if it is shorter. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``.

    A text that is null or has no words has an empty set and is never linked. Rows that share a key are linked only by
    text similarity. Rows with a null key can be linked, but ``component_id`` is null only if there is no other key in
    the component.
    """
    groups = _assign_components(docs, width, threshold, key, text)
    return groups.select(
        col("doc.key").alias(key), col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = DEFAULT_THRESHOLD,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key (nulls first) in each component of ``find_near_duplicate_groups``.

    The texts are shuffled once. Each task first deduplicates rows with the same key and text to avoid a hot key, and
    the join then reuses that partitioning.
    """
    identity_col = unused_column_name(docs, "identity")
    row_number_col = unused_column_name(docs, "copy")
    representatives = (
        _assign_components(docs, width, threshold, key, text)
        .filter("doc = first")
        .select(col("doc").alias(identity_col))
    )
    tiebreaker = to_json(struct(*(docs[name] for name in docs.columns if name != text)))
    row_number = F.row_number().over(
        Window.partitionBy(identity_col).orderBy(tiebreaker)
    )
    # Materialized fields are nullable. Cast up front, since an implicit cast in the join would cause another shuffle.
    keyed_docs = docs.withColumn(
        identity_col,
        document_identity(key, text).cast(
            representatives.schema[identity_col].dataType
        ),
    )
    keyed_docs = keyed_docs.withColumn(row_number_col, row_number).filter(
        col(row_number_col) == 1
    )
    return keyed_docs.join(
        representatives.distinct().hint("shuffle_hash"), identity_col, "semi"
    ).drop(identity_col, row_number_col)
