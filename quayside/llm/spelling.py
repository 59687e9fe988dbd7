"""Spelling variants: words that differ by one inserted, deleted or replaced code point.

Two words are one edit apart if their common prefix and common suffix together leave at most one code
point of the longer word. Words are laid out as padded matrices of code points, and two blocks of
words are compared at once, column by column.

An edit leaves one half of a word whole. So only words that share a half meet in a block: either the
first half or the rest, cut by the length of the shorter word. Half the words of a language may share a
common half. Their bucket is therefore cut into blocks of bounded size, and each two blocks of the
bucket form a tile, which is one row of a table and one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import broadcast_if_small, whole_text
from quayside.session import materialize

LEAST_LENGTH = 5
"""Fewest code points of a word that is compared."""
LEAST_SEEN = 3
"""Fewest occurrences of a word that is compared."""
BLOCK_WORDS = 512
"""About how many words a block holds."""
_PACKED_WORDS = 96
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIRS = "word string, near string, near_n long"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of every run of letters.

    Null texts have no words. Repeated rows count each time; other columns are ignored.
    """
    runs = documents.select(F.explode(F.regexp_extract_all(whole_text(), F.lit(WORD_PATTERN), F.lit(0))).alias("run"))
    return runs.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.count("*").alias("n"))


def _tiles(words: DataFrame) -> DataFrame:
    """One row per tile: the length ``short``, whether it shares a ``head``, whether it is one block, and its words.

    A word may be the shorter or the longer one of a pair, so it is cut by its own length and by one less.
    """
    size = F.length("word")
    cuts = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short")).where(F.col("short") >= LEAST_LENGTH)
    half = F.floor(F.col("short") / 2).cast("int")
    halves = cuts.select(
        "word", "n", "short", F.explode(F.array(F.lit(True), F.lit(False))).alias("head"),
    ).withColumn("half", F.when(F.col("head"), F.substring("word", F.lit(1), half)).otherwise(F.right("word", F.col("short") - half)))
    bucket = ["short", "head", "half"]
    halves = materialize(halves, "word-halves")

    large = materialize(halves.groupBy(*bucket).agg(F.count("*").alias("words")).where(F.col("words") > BLOCK_WORDS), "large-buckets")
    blocks = F.coalesce(F.ceil(F.col("words") / BLOCK_WORDS), F.lit(1)).cast("int")
    placed = (
        halves.join(broadcast_if_small(large), bucket, "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    member = F.struct("word", "n", (F.col("block") > F.col("other")).alias("right"))
    tiles = placed.groupBy(*bucket, low, high).agg(F.collect_list(member).alias("words"))
    return tiles.where(F.size("words") > 1).select("short", "head", (F.col("low") == F.col("high")).alias("single"), "words")


def _codes(words: list[str]) -> np.ndarray:
    """One column of code points per word, padded with zeros."""
    return np.ascontiguousarray(np.array(words, dtype=np.str_).view(np.uint32).reshape(len(words), -1).T)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every word in ``left`` with every word in ``right``."""
    alike = np.ones((left.shape[1], right.shape[1]), bool)
    common = np.zeros(alike.shape, np.uint8 if len(left) < 128 else np.int32)
    for here, there in zip(left, right, strict=True):
        # Padding equals padding, so it must not count.
        alike &= (here[:, None] == there[None, :]) & (here[:, None] != 0)
        if not alike.any():
            break
        common += alike
    return common


def near_in_tile(words: list[str], short: int, head: bool, tile: np.ndarray, right: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words that are one edit apart and that this tile must report.

    ``tile`` numbers the tiles that the words belong to, which may be several small ones. With ``right``,
    words marked by it are compared with the others; without it, all with all. A pair is reported by the
    tile of its shorter word's length, and by that of the heads if it has a whole head in common.
    """
    forward, backward = _codes(words), _codes([word[::-1] for word in words])
    sizes = np.array([len(word) for word in words])
    rows = columns = np.arange(len(words))
    if right is not None:
        rows, columns = rows[~right], columns[right]
    prefix = _common(forward[:, rows], forward[:, columns])
    longer = np.maximum(sizes[rows, None], sizes[columns])
    near = prefix + _common(backward[:, rows], backward[:, columns]) >= longer - 1
    near &= (np.minimum(sizes[rows, None], sizes[columns]) == short) & ((prefix >= short // 2) == head)
    near &= tile[rows, None] == tile[columns]
    if right is None:
        near &= rows[:, None] < columns
    first, second = np.nonzero(near)
    return rows[first], columns[second]


def _packs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, bool, list[int]]]:
    """Rows of the batch to compare at once: a large tile alone, small ones of equal kind together."""
    waiting: dict[tuple[int, bool], tuple[list[int], int]] = {}
    counts = pa.compute.list_value_length(batch["words"]).to_pylist()
    kinds = zip(batch["short"].to_pylist(), batch["head"].to_pylist(), batch["single"].to_pylist(), counts, strict=True)
    for row, (short, head, single, count) in enumerate(kinds):
        if not single:
            yield short, head, False, [row]
            continue
        rows, held = waiting.pop((short, head), ([], 0))
        rows.append(row)
        if held + count < _PACKED_WORDS:
            waiting[short, head] = rows, held + count
        else:
            yield short, head, True, rows
    yield from ((short, head, True, rows) for (short, head), (rows, _) in waiting.items())


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: both directions of every two words that are one edit apart.

    ``words`` has distinct, non-null ``word`` and ``n``. Every pair comes once in each direction.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for short, head, single, rows in _packs(batch):
                tiles = [batch["words"][row].values for row in rows]
                members = pa.concat_arrays(tiles)
                names, counts = members.field("word"), members.field("n").to_numpy()
                tile = np.repeat(np.arange(len(tiles)), [len(one) for one in tiles])
                right = None if single else members.field("right").to_numpy(zero_copy_only=False)
                first, second = near_in_tile(names.to_pylist(), short, head, tile, right)
                both, others = np.concatenate([first, second]), np.concatenate([second, first])
                if len(both):
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(both)), names.take(pa.array(others)), pa.array(counts[others])], ["word", "near", "near_n"])

    return _tiles(words).mapInArrow(compare, _PAIRS)


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every row of ``forms`` (word, form): where the forms lead in the end.

    Each turn doubles the steps taken, so a chain of a thousand forms takes ten turns.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        roots = stepped.select("word", "root")
        if stepped.where(F.col("next").isNotNull()).isEmpty():
            return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word of all texts with its likely standard form: ``word, form, root, n, n_near, form_n``.

    Words are runs of letters with A-Z in lower case, of at least LEAST_LENGTH code points and
    LEAST_SEEN occurrences (``n``). ``n_near`` counts the words one edit away. The ``form`` is the most
    frequent of them (on a tie the smallest in code-point order) if it occurs at least twice as
    often, else null. ``root`` is where following the forms ends, or the word itself. Null and empty
    texts have no words; without any word the result is empty.
    """
    counted = count_words(documents).where((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_SEEN))
    words = materialize(counted, "counted-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.order") >= 2 * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n"),
    )
    found = materialize(found, "word-forms")
    roots = follow_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
