"""Tests that comparisons scale linearly with near-duplicate cluster size, using 1-D points as rows."""

import numpy as np

from tellerhouse.llm.linkage import (
    collapse_exact_duplicates,
    find_links,
    with_components,
)
from tests.support.frames import to_multiset


def test_dense_cluster_compares_only_outliers_pairwise(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    class DistanceMatcher:
        def links(self, tile, left, right):
            comparison_count.add(len(left) * len(right))
            positions = tile["place"].to_numpy()
            return np.abs(positions[left, None] - positions[right]) <= 10

        def near_centre(self, block, sample_indices):
            positions = block["place"].to_numpy()
            return np.abs(positions - np.median(positions[sample_indices])) <= 5

    position_expr = (
        "CASE id WHEN 20000 THEN 13 WHEN 20001 THEN 99 ELSE id % 4 END AS place"
    )
    points_df = spark.range(20_002).selectExpr(
        "id", "id AS serial", "binary(string(id)) AS digest", position_expr
    )
    nodes_df = collapse_exact_duplicates(points_df, "place")
    links_df = find_links(
        points_df.selectExpr("0L AS group", "serial", "1 AS weight"),
        nodes_df,
        DistanceMatcher(),
        500,
    )
    result_df = with_components(points_df, nodes_df, links_df).select(
        "component_id", "n_links"
    )
    assert to_multiset(result_df) == {
        (0, 19_999): 15_000,
        (0, 20_000): 5000,
        (0, 5000): 1,
        (20_001, 0): 1,
    }
    assert comparison_count.value < 3 * 20_000
