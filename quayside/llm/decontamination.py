"""Find benchmark items inside long documents, also if a few of their words were changed.

MinHash containment search: every item keeps a sketch of its word shingles, the smallest hashes among
the rarest ones. Items are partitioned by size, and a size keeps so many hashes that an item contained
to the wanted share must have one of them in the document. Documents are looked up in this small index;
each hit is then checked by counting the item's shingles that the document really holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import bind, broadcast_if_small, text_key, whole_text, without_listed
from quayside.session import materialize

WORDS = 5
CONTAINMENT = 0.8
"""Least share of an item's shingles that a document must hold."""


def plain_words(text: Column) -> Column:
    """The words of a text in lower case; anything but letters and digits separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _shingles(text: Column, make: Callable[[Column], Column]) -> Column:
    """``make`` applied to every five neighbouring words of a text, or to all if there are fewer.

    The words are bound to a name, so that the optimizer cannot split the text again per shingle.
    """

    def over(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WORDS + 1, F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda at: make(F.slice(words, at, WORDS))))

    return bind(plain_words(text), over)


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def item_sketches(benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id`` and ``hash``: the sketch of each item, as many shingle hashes as its size needs.

    Of n shingles at most (1 - containment) n may be missing from a document, so among one more than
    that, at least one is present. This holds for any choice of them: shingles of the fewest items come
    first, then the smallest hashes. A phrase that many items open with is therefore looked up only for
    items that would be found by this phrase alone.
    """
    texts = benchmark.select("item_id", whole_text().alias("text"))
    hashes = F.array_distinct(_shingles(F.col("text"), F.xxhash64))
    shingled = materialize(
        texts.select("item_id", text_key().alias("text_key"), F.explode(hashes).alias("hash")).distinct(), "benchmark-shingles"
    )
    shared = materialize(shingled.groupBy("hash").agg(F.count("*").alias("items")).where("items > 1"), "shared-shingles")
    ranked = shingled.join(broadcast_if_small(shared), "hash", "left").select(
        "item_id", "text_key", F.struct(F.coalesce("items", F.lit(1)).alias("items"), "hash").alias("shingle")
    )
    items = ranked.groupBy("item_id", "text_key").agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
    kept = F.floor(F.size("shingles") * (1 - containment) + 1e-9).cast("int") + 1
    return items.select("item_id", F.explode(F.slice("shingles", F.lit(1), kept)["hash"]).alias("hash"))


def _held_items(documents: DataFrame, benchmark: DataFrame, containment: float) -> DataFrame:
    """``doc_id``, ``text_key``, ``item_id`` and ``contained`` of every row that holds an item."""
    sketches = materialize(item_sketches(benchmark, containment).distinct(), "benchmark-sketches")
    texts = documents.select("doc_id", whole_text().alias("text"))
    keyed = texts.withColumn("text_key", text_key())
    hashed = keyed.select("doc_id", "text_key", F.explode(_shingles(F.col("text"), F.xxhash64)).alias("hash"))
    hits = hashed.join(broadcast_if_small(sketches), "hash").select("doc_id", "text_key", "item_id").distinct()
    hits = materialize(hits, "benchmark-hits")

    items = benchmark.select("item_id", F.array_distinct(_shingles(whole_text(), _joined)).alias("item_shingles"))
    found = broadcast_if_small(hits.withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"}))
    checked = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")))
    held = F.size(F.array_intersect("item_shingles", _shingles(F.col("text"), _joined)))
    return (
        checked.join(items, "item_id")
        .select("doc_id", "text_key", "item_id", (held / F.size("item_shingles")).alias("contained"))
        .where(F.col("contained") >= containment)
    )


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``contained``, the share of the item's shingles in the document.

    One row for each document and item with a share of at least ``containment``. Repeated rows give one
    result. Null and empty texts hold and match nothing; an item of fewer than five words matches only
    a document of just these words. Documents are read as a whole and not shuffled, as long as
    the list of hits is small.
    """
    return _held_items(documents, benchmark, containment).select("doc_id", "item_id", "contained").distinct()


def without_contaminated(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    return without_listed(documents, _held_items(documents, benchmark, containment))
