"""Test near-duplicate detection against brute-force pairwise comparison."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from phasorlake.llm import queries, vector_dedup
from phasorlake.llm.cliques import build_large_groups
from phasorlake.llm.graph import find_connected_components
from phasorlake.llm.joins import join_lookup
from phasorlake.llm.lattice import ROOTS, LatticeHash, find_nearest_e8
from phasorlake.llm.simhash import (
    choose_segment_count,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from phasorlake.llm.tiles import (
    find_oversized_cells,
    assign_tiles,
    assign_tiles_with_groups,
)
from phasorlake.llm.vector_dedup import near_duplicate_vectors
from phasorlake.plans.groups import map_groups
from tests.llm.corpus import documents, generate_text, table, very_long_texts
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    get_physical_plan,
    collect_rows,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(nodes, edges):
    return {
        node: min(group)
        for group in reference_connected_components(nodes, edges)
        for node in group
    }


def vector_with_cosine_similarity(rng, unit_vector, cosine):
    orthogonal = rng.standard_normal(unit_vector.shape)
    orthogonal -= (orthogonal * unit_vector).sum(axis=-1, keepdims=True) * unit_vector
    orthogonal /= np.linalg.norm(orthogonal, axis=-1, keepdims=True)
    return cosine * unit_vector + math.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(rng, count):
    vectors = rng.standard_normal((count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_simhash_groups_match_brute_force(spark, corpus_dir, corpus_texts):
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in corpus_texts.items()
    }
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_component_roots(fingerprints, edges)
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    ]
    assert (
        len(set(roots.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    assert_same_rows(queries.simhash_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize(("distance", "segments"), [(2, 16), (2, 32), (3, 8), (1, 2)])
def test_preserves_connectivity_in_oversized_cells_and_chains(
    spark, distance, segments
):
    rng, fingerprints = random.Random(distance), [0, (1 << 64) - 1, 1 << 63]
    fingerprints += [rng.getrandbits(64) for _ in range(5)]
    for _ in range(600):
        for flipped in (
            rng.sample(range(56, 64), 2),
            rng.sample(range(64), rng.randint(1, 4)),
        ):
            fingerprints.append(
                rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped)
            )
    nodes = {bits - (bits >> 63 << 64) for bits in fingerprints}
    pairs = itertools.combinations(nodes, 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) % (1 << 64)).bit_count() <= distance
    ]
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    actual = collect_rows(
        link_fingerprints(nodes_df, distance, segments, block_rows=16)
    )
    assert reference_component_roots(nodes, actual) == reference_component_roots(
        nodes, expected
    )


def test_segment_count_increases_with_corpus_size():
    assert [
        choose_segment_count(count) for count in (0, 10**8, 10**10, 10**12)
    ] == [16, 16, 32, 32]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 3000)
    second_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    rows = [
        *[
            (5, long_text, "s"),
            (3, long_text.upper().replace("É", "é").replace("SS", "ß") + " x", "s"),
        ],
        *[
            (None, long_text, "s"),
            (None, third_text, "s"),
            (7, second_text, "s"),
            (7, second_text, "s"),
        ],
        *[(9, None, None), (8, " ", None), (5, "alone", "s")],
    ]
    docs = table(spark, rows)
    assert_same_rows(
        near_duplicate_groups(docs).drop("fingerprint"),
        [
            (5, 3),
            (3, 3),
            (None, 3),
            (None, None),
            (7, 7),
            (7, 7),
            (9, 8),
            (8, 8),
            (5, 5),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text", "source"),
        [rows[n] for n in (1, 3, 4, 7, 8)],
    )


def test_fingerprints_of_very_long_texts(spark):
    actual = collect_rows(
        near_duplicate_groups(documents(spark, very_long_texts())).orderBy("doc_id")
    )
    assert [row[1] % (1 << 64) for row in actual] == list(
        map(plain_fingerprint, very_long_texts())
    )


def test_empty_tables(spark):
    assert collect_rows(drop_near_duplicates(table(spark, []))) == []
    assert collect_rows(near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA))) == []


def test_connected_components_of_graph_too_large_for_one_task(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(150)] + [(1000, 1001 + n) for n in range(200)]
    edges += [(rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(150)]
    edges = [(a, b) for a, b in edges if a != b]
    actual = collect_rows(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), task_links=100
        )
    )
    nodes = set(itertools.chain(*edges))
    assert sorted(node for node, _ in actual) == sorted(nodes)
    assert reference_component_roots(nodes, actual) == reference_component_roots(
        nodes, edges
    )
    assert len({component for _, component in actual}) == len(
        reference_connected_components(nodes, edges)
    )


def test_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 > 0, NULL, id) AS key")
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (3, "cold")], "key long, value string"
    )
    settings = {
        "autoBroadcastJoinThreshold": "1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        joined = join_lookup(skewed_df, lookup_df, ["key"], "id").selectExpr(
            "value", "spark_partition_id()"
        )
        rows = collect_rows(joined)
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.{name}")
    hot_partitions = [partition_id for value, partition_id in rows if value == "hot"]
    assert (len(rows), len(hot_partitions), [v for v, _ in rows].count("cold")) == (
        9000,
        6000,
        1,
    )
    assert max(np.bincount(hot_partitions)) < 1200
    assert "Broadcast" not in get_physical_plan(joined)


def test_splits_oversized_cell_into_bounded_tiles(spark):
    tiles = assign_tiles(
        spark.range(2000).selectExpr("id AS node", "0L AS cell"), block_rows=100
    )
    sizes = [size for _, size in collect_rows(tiles.groupBy("tile").count())]
    assert len(sizes) == 20 * 21 / 2 and max(sizes) < 270


def test_tiling_skips_only_intra_group_comparisons(spark):
    members = spark.range(4000).selectExpr(
        "id AS node", "id % 2 AS cell", "if(id IN (0, 2, 4), NULL, id % 2) AS group"
    )
    tiles = assign_tiles_with_groups(
        members, find_oversized_cells(members, 100), block_rows=100
    )
    counts = tiles.groupBy("cell", "group").count()
    assert_same_rows(counts, [(0, 0, 1997), (0, None, 3 * 21)])


def test_bounds_limit_pairwise_comparison_to_ambiguous_cliques(spark):
    # Centres are in units of the threshold angle: two cliques guaranteed to match, one too far
    # from all the others, and one that matches only some members of the second.
    max_angle = math.acos(0.98)
    centres = [0.0, 0.8, 5.0, 1.8]
    angles = [
        max_angle * (centre + step / 100)
        for centre in centres
        for step in (-2, -1, 0, 1, 2)
    ]
    rows = [
        (n, [1e200 * math.cos(a), 1e200 * math.sin(a)], [7, 8])
        for n, a in enumerate(angles)
    ]
    hashed = spark.createDataFrame(
        [*rows, (99, [1.0, 0.0], [6])],
        "node long, vector array<double>, cells array<long>",
    ).selectExpr("*", "0 AS label", "2L AS copies")
    oversized_cells = spark.createDataFrame([(7, 20), (8, 20)], "cell long, size long")
    groups = build_large_groups(hashed, oversized_cells, 0.98, block_rows=100)
    assert_same_rows(groups.members, [(node, 0) for node in range(20)])
    edge_counts = groups.settled.groupBy("a").sum("links")
    assert_same_rows(
        edge_counts, [(node, 18 if node < 10 else 8) for node in range(20)]
    )
    compared = {node for (node,) in collect_rows(groups.tiles.select("node"))}
    assert compared >= {*range(5, 10), *range(15, 20)} and not compared & set(
        range(10, 15)
    )


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-4, 4, (2000, 8))
    nearest = find_nearest_e8(points)
    assert ROOTS.shape == (240, 8) and (np.square(ROOTS).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ ROOTS.T).max() <= 1 + 1e-12


@pytest.mark.parametrize("rows", [1000, 10**9])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(rows):
    rng = np.random.default_rng(1)
    lsh = LatticeHash.for_recall(0.98, 0.999, rows)
    vectors = random_unit_vectors(rng, 4000)
    cells = lsh.cells(vectors)
    neighbour_cells = lsh.cells(vector_with_cosine_similarity(rng, vectors, 0.98))
    assert (cells[:, :, None] == neighbour_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= 0.995
    assert len(np.unique(cells)) > 0.95 * cells.size


def test_vector_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = list(random_unit_vectors(rng, 100))
    vectors += [
        vector_with_cosine_similarity(rng, vectors[0], rng.uniform(0.985, 0.999))
        for _ in range(120)
    ]
    vectors += [
        vector_with_cosine_similarity(rng, vectors[n], rng.uniform(0.97, 0.99))
        for n in range(1, 80)
    ]
    for centre in (
        vectors[0],
        vector_with_cosine_similarity(rng, vectors[0], 0.981),
        vector_with_cosine_similarity(rng, vectors[0], 0.9),
    ):
        vectors += [
            vector_with_cosine_similarity(rng, centre, 0.9995) for _ in range(40)
        ]
    for _ in range(30):
        vectors.append(vector_with_cosine_similarity(rng, vectors[-1], 0.985))
    vectors += [vectors[0]] * 5 + [vectors[50]] * 2
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    adjacency = (np.inner(vectors, vectors) >= 0.98) & np.equal.outer(labels, labels)
    roots = reference_component_roots(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = [
        (i, int(row.sum()) - 1, roots[i], roots[i] == i)
        for i, row in zip(ids, adjacency)
    ]
    scales = np.resize([1.0, 1e200, 1e-200], (len(vectors), 1))
    rows = list(zip(ids, (vectors * scales).tolist(), labels))

    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    edge_cases = (
        [(v, 1) for v in invalid * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    rows += [(1000 + n, *row) for n, row in enumerate(edge_cases)]
    expected += [(1000 + n, 0, 1000 + n, True) for n in range(len(edge_cases))]
    rows += [(2000, [1.0, 2.0], 1)] * 2 + [(None, [2.0, 4.1], 1)]
    expected += [(2000, 2, 2000, True)] * 2 + [(None, 2, 2000, False)]
    assert_same_rows(
        near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA), block_rows=16),
        expected,
    )


def test_unrelated_sample_vectors_are_not_grouped(spark, corpus_dir):
    actual = collect_rows(queries.embedding_duplicates(spark, corpus_dir))
    assert len(actual) == queries.read_table(spark, corpus_dir, "embeddings").count()
    assert all(row == (row[0], 0, row[0], True) for row in actual)


def test_synthetic_clusters_have_exact_degrees_and_bounded_shuffle(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(3)
    shuffle_row_counts = []
    loose_centre, tight_centre, *unrelated = random_unit_vectors(rng, 200)
    nearby_centre = vector_with_cosine_similarity(rng, tight_centre, 0.99)
    clusters = [
        (loose_centre, 4000, 0.992),
        (tight_centre, 600, 0.9999),
        (nearby_centre, 600, 0.9999),
    ]
    vectors = [
        vector_with_cosine_similarity(rng, np.tile(centre, (size, 1)), cosine)
        for centre, size, cosine in clusters
    ]
    vectors = np.vstack(
        [
            *vectors,
            unrelated,
            vector_with_cosine_similarity(rng, np.array(unrelated[:20]), 0.99),
        ]
    )
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": list(vectors),
        "label": [0] * len(vectors),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")

    def map_groups_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(vector_dedup, "map_groups", map_groups_spy)
    actual = sorted(collect_rows(queries.embedding_duplicates(spark, str(tmp_path))))
    degrees = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    assert [row[1] for row in actual] == degrees.tolist() and degrees[
        :4000
    ].min() < 3999
    assert [row[2] for row in actual[:5200]] == [0] * 4000 + [4000] * 1200
    assert sum(shuffle_row_counts) < 3 * 4000
