"""Tests for lattice hashing of embeddings against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from gridmart.llm.lattice_dedup import (
    NEIGHBOURS,
    LatticeTables,
    link_embeddings,
    nearest_lattice_points,
)
from tests.llm.corpora import brute_force_components, make_documents
from tests.support import assert_rows_equal

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def _vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def _random_unit_vectors(rng, count, dim=32):
    vectors = rng.normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert (
        len(NEIGHBOURS) == 240
        and (nearest.sum(1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ NEIGHBOURS.T <= 1 + 1e-12).all()


@pytest.mark.parametrize("group_size", [100, 10**4, 10**7])
def test_high_recall_at_threshold_and_few_false_positives_across_group_sizes(
    group_size,
):
    rng = np.random.default_rng(1)
    tables = LatticeTables.plan(group_size, 0.93, 0.999, 2, 0)
    unit_vectors = _random_unit_vectors(rng, 1500, 64)

    def find_collisions(other_vectors):
        left_cells, right_cells = (
            tables.cells(vectors, np.zeros(len(unit_vectors), np.int64))
            for vectors in (unit_vectors, other_vectors)
        )
        return (left_cells == right_cells[..., :1]).any(2) | (
            right_cells == left_cells[..., :1]
        ).any(2)

    assert (
        find_collisions(_vectors_at_cosine(rng, unit_vectors, 0.93)).any(1).mean()
        >= 0.995
    )
    assert find_collisions(_random_unit_vectors(rng, 1500, 64)).mean() <= max(
        500 / group_size, 1e-4
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    unit_vectors = _random_unit_vectors(rng, 30)
    dense_cluster = _vectors_at_cosine(rng, np.repeat(unit_vectors[:1], 60, 0), 0.965)
    vectors = [
        *unit_vectors,
        *3 * _vectors_at_cosine(rng, unit_vectors, 0.931),
        *_vectors_at_cosine(rng, unit_vectors, 0.929),
        *dense_cluster,
        *unit_vectors[:5],
    ]
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    base_vector = rows[1][1]
    rows += [
        rows[3],
        (None, base_vector, 1),
        (900, base_vector, 2),
        (901, base_vector, None),
        (902, base_vector, None),
        (903, base_vector[:8], 1),
    ]
    rows += [
        (904, [1e200 * value for value in base_vector], 1),
        (905, [1e-200 * value for value in base_vector], 1),
    ]
    for vector in (
        None,
        [],
        [0.0] * 32,
        [None, *base_vector[1:]],
        [math.nan, *base_vector[1:]],
        [math.inf, *base_vector[1:]],
    ):
        rows += [(len(rows), vector, 1), (len(rows) + 1, vector, 1)]

    def normalize(vector):
        values = np.array(vector or [], float)
        if np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            return values / np.linalg.norm(values)

    normalized = [
        normalize(vector) if label is not None else None for _, vector, label in rows
    ]

    def is_linked(i, j):
        a, b = normalized[i], normalized[j]
        return (
            a is not None
            and b is not None
            and rows[i][2] == rows[j][2]
            and len(a) == len(b)
            and a @ b >= 0.93
        )

    linked_df = link_embeddings(
        make_documents(spark, rows, EMBEDDING_SCHEMA), recall=1 - 1e-7, block_load=16
    )
    assert_rows_equal(
        linked_df, brute_force_components([row[0] for row in rows], is_linked)
    )


def test_handles_empty_input(spark):
    linked_df = link_embeddings(make_documents(spark, [], EMBEDDING_SCHEMA))
    assert linked_df.collect() == []
    assert (
        linked_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
