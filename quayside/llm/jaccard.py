"""Exact join of documents whose word shingles are similar, up to connected groups.

Each text's shingles are put into one global order, frequent ones last. Two sets with a Jaccard
similarity of at least SIMILARITY share a shingle among the first few of each, so only those are
indexed. Every index list is read by position. Its first member, whose early shingles are the
least peculiar ones, is compared with the others. What these comparisons found is then used for
all other pairs of the list: pairs already connected need no answer, and pairs whose overlap
with the first member bounds their own overlap too tightly are skipped. Only what is left is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import broadcast_if_small, text_key, without_listed, without_repeats
from quayside.llm.components import connected_components
from quayside.llm.shingles import shingle_sets
from quayside.session import limit_batches, materialize

SIMILARITY = 80
"""Least Jaccard similarity of linked documents, in percent."""
FREQUENT_SHINGLES = 4_000_000
"""Most shingles that are treated as frequent; their table is sent to all executors."""
MANY_IDS = 20
"""A text that more ids share than this is looked up from a small table instead of by a shuffle."""
_EARLY = np.uint64(3 * (1 << 64) // 10)
_RANGES = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
"""Where the hashes of a batch are cut, so that they are counted in ranges of a sixteenth."""
_ROWS = 512


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, _ROWS):
        yield batch.slice(start, _ROWS)


def count_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``shingle`` and ``seen`` of the early shingles of a batch of texts and of those that several texts share.

    The hashes are sorted in place and counted range by range, so that little more than two copies
    of them is held at a time.
    """
    parts = [np.concatenate([*shingle_sets(part["text"].to_pylist()), np.empty(0, np.uint64)]) for part in _parts(batch)]
    shingles = np.concatenate([*parts, np.empty(0, np.uint64)])
    del parts
    shingles.sort()
    for same_range in np.split(shingles, np.searchsorted(shingles, _RANGES)):
        hashes, counts = np.unique(same_range, return_counts=True)
        kept = (counts > 1) | (hashes < _EARLY)
        columns = [pa.array(hashes[kept].view(np.int64)), pa.array(counts[kept], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["shingle", "seen"])


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many texts share, as sorted hashes, and how often each was counted.

    Shingles with an early hash are the ones that get indexed, so they are counted in full. Of the
    others, only those that repeat inside a batch of texts are reported. A shingle is frequent from
    a count of 4 on, or from the lowest power of two that leaves at most FREQUENT_SHINGLES.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(count_shingles, batches))

    counted = texts.mapInArrow(reported, "shingle long, seen long").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    counted = materialize(counted.where("seen >= 4"), "frequent-shingles")
    power, kept = 2, 0
    for row in counted.groupBy(F.floor(F.log2("seen")).alias("power")).count().orderBy(F.desc("power")).collect():
        kept += row["count"]
        if kept > FREQUENT_SHINGLES:
            power = row["power"] + 1
            break
    table = counted.where(F.floor(F.log2("seen")) >= power).toArrow()
    hashes = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table["seen"].to_numpy()[order]


def prefix_length(size: int) -> int:
    """How many of a set's first shingles must be indexed to meet every similar set."""
    return size - -(-SIMILARITY * size // 100) + 1


def index_entries(texts: DataFrame) -> DataFrame:
    """``shingle``, ``doc``, ``size`` and ``place`` of the first shingles of every text."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = frequent.value
        for part in chain.from_iterable(map(_parts, batches)):
            docs, sizes, kept = [], [], []
            for doc, shingles in zip(part["doc_id"].to_pylist(), shingle_sets(part["text"].to_pylist()), strict=True):
                if not len(shingles):
                    continue
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, shingles), len(hashes) - 1)
                    often = np.where(hashes[at] == shingles, seen[at], 0)
                    shingles = shingles[np.argsort(often, kind="stable")]
                docs.append(doc)
                sizes.append(len(shingles))
                kept.append(shingles[: prefix_length(len(shingles))])
            lengths = [len(one) for one in kept]
            places = np.concatenate([*map(np.arange, lengths), np.empty(0, int)])
            columns = [
                pa.array(np.concatenate([*kept, np.empty(0, np.uint64)]).view(np.int64)),
                pa.array(np.repeat(np.array(docs, np.int64), lengths)),
                pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                pa.array(places.astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "doc", "size", "place"])

    return texts.mapInArrow(entries, "shingle long, doc long, size int, place int")


def _needed(size: str, other: str) -> str:
    """SQL for the least overlap at which sets of these sizes are similar."""
    return f"({SIMILARITY} * ({size} + {other}) + {99 + SIMILARITY}) div {100 + SIMILARITY}"


def index_lists(entries: DataFrame) -> DataFrame:
    """The entries that share their shingle with another document, each with its list's first member.

    The first member is the one whose shared shingle comes earliest. It is found by an aggregation
    that combines before the shuffle, and attached by a join that Spark can split for long lists.
    """
    first = F.min(F.struct("place", "doc", "size"))
    leaders = entries.groupBy("shingle").agg(first.alias("first"), F.count("*").alias("members")).where("members > 1")
    leaders = leaders.select("shingle", *(F.col(f"first.{name}").alias(f"first_{name}") for name in ("place", "doc", "size")))
    return entries.join(leaders, "shingle")


def compare(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Columns a, b, ``size_a``, ``size_b`` and ``overlap``: the exact shingle counts of each pair."""
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    wanted = texts.join(broadcast_if_small(ids), "doc_id", "left_semi")
    sides = [wanted.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    schema = "a long, b long, size_a int, size_b int, overlap int"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                left, right = (shingle_sets(part[f"text_{side}"].to_pylist()) for side in "ab")
                counts = [(len(x), len(y), len(np.intersect1d(x, y, assume_unique=True))) for x, y in zip(left, right, strict=True)]
                columns = [part["a"], part["b"], *(pa.array(column, pa.int32()) for column in zip(*counts, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "size_a", "size_b", "overlap"])

    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(count, schema)


def _similar(compared: DataFrame) -> DataFrame:
    return compared.where(f"100 * overlap >= {SIMILARITY} * (size_a + size_b - overlap)").select("a", "b")


def _unconnected_pairs(lists: DataFrame, compared: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of the lists that may be similar after all that the first members' answers tell.

    A pair is left out if it is connected already, if the places of the shared shingle leave too
    little to overlap, or if the overlaps with the first member do: what both share lies inside
    the smaller of these overlaps or outside the first member.
    """
    answers = compared.select(F.col("a").alias("first_doc"), F.col("b").alias("doc"), "overlap")
    known = (
        lists.join(answers, ["first_doc", "doc"], "left")
        .join(components.select(F.col("id").alias("doc"), "component"), "doc", "left")
        .join(components.select(F.col("id").alias("first_doc"), F.col("component").alias("main")), "first_doc", "left")
        .where("doc != first_doc")
        .select(
            "shingle", "doc", "size", "place", F.expr("size - place").alias("rest"), "overlap",
            F.coalesce("component", "doc").alias("component"),
            F.coalesce("main", "first_doc").alias("main"),
        )
    )
    known = materialize(known, "answered-lists")
    # Members outside the first member's component meet all others; members inside it never each other.
    condition = f"""
        x.shingle = y.shingle AND x.component != y.component AND (y.component = y.main OR x.doc < y.doc)
        AND least(x.rest, y.rest) >= {_needed("x.size", "y.size")}
        AND (x.overlap IS NULL OR y.overlap IS NULL
             OR least(x.overlap, y.overlap) + least(x.size - x.overlap, y.size - y.overlap) >= {_needed("x.size", "y.size")})
    """
    pairs = known.where("component != main").alias("x").join(known.alias("y"), F.expr(condition))
    return pairs.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def similar_components(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set sizes (doc, size) and components (id, component) of different texts (doc_id, text)."""
    limit_batches(texts.sparkSession)
    entries = materialize(index_entries(texts), "index-entries")
    lists = materialize(index_lists(entries), "index-lists")
    near = lists.where(f"doc != first_doc AND least(size - place, first_size - first_place) >= {_needed('size', 'first_size')}")
    pairs = materialize(near.select(F.col("first_doc").alias("a"), F.col("doc").alias("b")).distinct(), "first-pairs")
    compared = materialize(compare(texts, pairs), "compared")
    rest = materialize(_unconnected_pairs(lists, compared, connected_components(_similar(compared))), "other-pairs")
    links = _similar(compared).union(_similar(compare(texts, rest)))
    return entries.where("place = 0").select("doc", "size"), connected_components(links)


def _grouped_texts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every id and text with its number of ``rows``, and every text with its size and group.

    Inside the similarity join a text goes by its ``text_key``, so ids may be null or repeated. A group
    is named after its head, the text with the smallest id (``head_id``, ``head_key``).
    """
    pairs = documents.groupBy("doc_id", text_key().alias("text_key")).agg(F.count("*").alias("rows"))
    pairs = materialize(pairs, "ids-and-texts")
    first = materialize(pairs.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("ids")), "first-copies")
    copies = pairs.join(broadcast_if_small(first.where("ids > 1")), "text_key").where("NOT doc_id <=> first")
    texts = without_repeats(without_listed(documents.select("doc_id", "text"), copies), pairs.where("rows > 1"))
    sizes, components = similar_components(texts.select(text_key().alias("doc_id"), "text"))

    components = components.withColumnRenamed("id", "text_key")
    head = F.min(F.struct(F.col("first").isNull().alias("unnamed"), "first", "text_key")).alias("head")
    heads = materialize(components.join(first, "text_key").groupBy("component").agg(head), "group-heads")
    groups = (
        first.join(sizes.withColumnRenamed("doc", "text_key"), "text_key", "left")
        .join(components, "text_key", "left")
        .join(broadcast_if_small(heads), "component", "left")
        .select(
            "text_key",
            "ids",
            F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"),
            F.when(F.col("head").isNull(), F.col("first")).otherwise(F.col("head.first")).alias("head_id"),
            F.coalesce("head.text_key", "text_key").alias("head_key"),
        )
    )
    return pairs, materialize(groups, "text-groups")


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Every id and text with its text's group.

    The groups of texts that many ids share are sent to the ids, which then need not meet in one task.
    """
    shared = materialize(groups.where(f"ids > {MANY_IDS}"), "shared-texts")
    sent = broadcast_if_small(shared)
    rare = pairs.join(broadcast_if_small(shared.select("text_key")), "text_key", "left_anti")
    return pairs.join(sent, "text_key").unionByName(rare.join(groups.where(f"ids <= {MANY_IDS}"), "text_key"))


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document, one row per input row.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
    SIMILARITY percent; the component is the smallest id reachable by links, or null if none of its
    documents has an id. Copies of a text are joined once. Null, empty and blank texts have no shingles
    and form components of their own. Ids may be null, repeated or shared by different texts.
    """
    pairs, groups = _grouped_texts(documents)
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("head_id"))
    return (
        _with_groups(pairs, groups)
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .select("doc_id", "n_shingles", component.alias("component_id"))
    )


def one_per_group(documents: DataFrame) -> DataFrame:
    """One document, with all its columns, of each component: the one with the smallest id.

    Texts without shingles all stay, but any id and text are kept only once.
    """
    pairs, groups = _grouped_texts(documents)
    others = _with_groups(pairs, groups).where("n_shingles > 0 AND NOT (text_key = head_key AND doc_id <=> head_id)")
    return without_repeats(without_listed(documents, others), pairs.where("rows > 1"))
