"""Sharding, nearest neighbours, web archives and the pipeline."""

import base64
import gzip
import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import nearest, sharding, warc
from quayside.session import run_path


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.createDataFrame(list(itertools.product(range(8), repeat=3)), "x int, y int, z int")
    index = sharding.hilbert_index([F.col(axis) for axis in "xyz"], bits=3)
    walk = cells.select("x", "y", "z", index.alias("at")).orderBy("at").collect()
    assert [row["at"] for row in walk] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in itertools.pairwise(walk))


def test_shards_are_even_and_gapless(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    placed = sharding.hilbert_shards(docs, 24).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(placed) == docs.count() and sizes.max() - sizes.min() <= 1 and len(sizes) == 24
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert sharding.hilbert_shards(docs.limit(0), 24).count() == 0


def test_shards_part_sources_that_begin_alike(spark):
    rows = [(i, "text", "en", f"wikipedia_{('de', 'en')[i % 2]}") for i in range(40)]
    placed = sharding.hilbert_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 2)
    assert all(row.shard == row.doc_id % 2 for row in placed.collect())


def test_neighbours_found_where_few_leaves_are_opened(spark, tmp_path):
    # Made-up vectors without clusters, so many that a query opens about a sixteenth of each tree.
    matrix = np.random.default_rng(11).standard_normal((40_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    pq.write_table(pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)}), tmp_path / "vectors.parquet")
    vectors = spark.read.parquet(str(tmp_path / "vectors.parquet"))
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 400 = 0")).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        distance = ((matrix - matrix[query]) ** 2).sum(axis=1)
        hits += len(set(np.argsort(distance)[1:11]) & set(group["vec_id"]))
    assert len(found) == 1000 and hits >= 0.9 * len(found)


def test_search_of_clustered_vectors_ends_early():
    # Made-up vectors in clusters of about fifty.
    draw = np.random.default_rng(12)
    centres = draw.standard_normal((400, 64))
    matrix = centres[draw.integers(0, len(centres), 20_000)] + 0.15 * draw.standard_normal((20_000, 64))
    forest = nearest.Forest(matrix, [nearest.grow_tree(matrix, nearest.LEAF_ROWS, seed) for seed in range(nearest.TREES)])
    opened, hits = 0, 0
    for query in range(0, 2000, 50):
        rows = np.concatenate([forest.trees[tree].members[leaf] for tree, leaf in nearest.search_forest(forest, matrix[query], 11)])
        opened += len(rows)
        hits += len(set(np.argsort(((matrix - matrix[query]) ** 2).sum(axis=1))[1:11]) & set(rows))
    assert hits >= 0.95 * 400 and opened < 40 * nearest.SEARCH_ROWS / 4


def test_neighbours_found_and_ties_by_id(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    rows = nearest.usable_vectors(vectors).toPandas()
    matrix, ids = np.stack(rows["vector"].to_list()), rows["vec_id"].to_numpy()
    hits = 0
    for query, group in found.groupby("query_id"):
        distance = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(axis=1))
        hits += len(set(ids[np.lexsort((ids, distance))][1:11]) & set(group["vec_id"]))
    assert hits >= 0.9 * len(found) and len(found) == 10 * found["query_id"].nunique()


def test_unusable_vectors_and_copies(spark):
    # Made-up vectors: copies, null, zero, broken and short ones.
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [3.0]), (8, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id IN (0, 3, 8)"), k=2).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (8, 1, 0, 1.0), (8, 2, 1, 1.0)]
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_merge_runs():
    draw = np.random.default_rng(3)
    for count in range(9):
        runs = [sorted(draw.integers(0, 20, draw.integers(0, 6)).tolist()) for _ in range(count)]
        assert list(warc.merge_runs(runs, key=lambda item: item)) == sorted(itertools.chain(*runs))


def test_archive_round_trip(spark):
    # Made-up pages: copies, null and empty payloads, line ends that look like record ends.
    html = ["<p>a</p>", "x\r\n\r\nWARC/1.1\r\n\r\n", None, "<p>a</p>", "", "é🙂", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://www.b{i % 2}.org/p", h) for i, h in enumerate(html)] + [(9, None, "z")], "page_id long, url string, html string")
    index = warc.archive_index(pages, F.timestamp_seconds("page_id"), run_path(spark, "archive-test")).collect()
    first = {}
    for row in sorted(index, key=lambda row: row.page_id):
        payload = ((html + [None, None, "z"])[row.page_id] or "").encode()
        origin = first.setdefault(payload, row.page_id)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.record_type) == (len(payload), "response" if origin == row.page_id else "revisit")
        assert row.refers_to == (None if origin == row.page_id else origin)
    assert [row.url_key for row in index] == sorted(row.url_key for row in index) and len(index) == len(html) + 1


def test_archive_of_odd_pages(spark):
    # Made-up pages: hashed, negative, missing and repeated ids, read in a session far from UTC.
    rows = [(1 << 60, "http://a", "x"), ((1 << 60) + 1, "http://a", "x"), (None, "http://a", "x"), (None, "http://b", "y"), (0, "http://a", "z"), (-5, None, "z"), (0, "http://a", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        path = run_path(spark, "archive-odd")
        index = warc.archive_index(pages, F.timestamp_seconds(F.lit(0)), path).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    found = [(row.page_id, row.record_type, row.refers_to, row.payload_bytes) for row in index]
    first = 1 << 60
    assert sorted(found, key=str) == sorted(
        [(first, "response", None, 1), (first + 1, "revisit", first, 1), (None, "revisit", first, 1), (None, "response", None, 1)]
        + [(-5, "response", None, 1)] + [(0, "revisit", -5, 1)] * 2, key=str)
    assert {row.captured for row in index} == {"1970-01-01T00:00:00Z"}
    assert warc.archive_index(pages.limit(0), F.timestamp_seconds(F.lit(0)), run_path(spark, "archive-none")).count() == 0


def test_damaged_payload_is_an_error():
    # A made-up record whose payload no longer has the declared digest.
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())

    def record(payload):
        fields = [b"WARC/1.1", b"WARC-Type: response", b"WARC-Record-ID: <urn:page:1>", b"WARC-Date: 1970-01-01T00:00:00Z", b"WARC-Payload-Digest: sha1:" + digest]
        fields.append(b"Content-Length: %d" % len(http + payload))
        return gzip.compress(b"\r\n".join(fields) + b"\r\n\r\n" + http + payload + b"\r\n\r\n")

    assert warc.index_run("f", record(b"abc"))[0][6] == 3
    with pytest.raises(ValueError, match="Damaged"):
        warc.index_run("f", record(b"abd"))


def test_pipeline_keeps_clean_documents(spark, sf0001):
    kept = corpus_pipeline.run(spark, sf0001)
    total = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert 0.5 * total < kept.count() < total and kept.where("size(token_ids) > 0").count() > 0.9 * kept.count()
