"""Similarities of products when one customer holds a large part of the catalog."""

from pyspark.sql import functions as F

from tourbillon.operators import recommend


def test_pairs_of_one_large_basket_are_spread_over_tasks(spark):
    quantities = {p: p % 5 + 1 for p in range(60)}
    cells = spark.createDataFrame([(1, p, q) for p, q in quantities.items()] + [(2, 3, 2), (2, 7, 4), (None, 1, 1)],
                                  "customer_id long, product_id long, quantity long")
    pieces = recommend.basket_pieces(cells, pairs_per_task=100, piece=8)
    held = pieces.groupBy(F.spark_partition_id()).agg(F.sum(F.size("left") * F.size("right")).alias("pairs")).collect()
    assert len(held) > 4 and max(row.pairs for row in held) < sum(row.pairs for row in held) / 2

    expected = {(a, b): quantities[a] * quantities[b] for a in range(60) for b in range(a + 1, 60)}
    expected[3, 7] += 8
    assert {(r.a, r.b): r.dot for r in recommend.co_purchases(pieces).collect()} == expected


def test_best_partners_are_ranked_by_rounded_score_then_id(spark):
    scores = {2: 0.5, 3: 0.5 + 1e-12, 4: 0.9, 5: 0.1, 6: 0.5 - 1e-12, 7: 0.2}
    similarity = spark.createDataFrame([(1, other, score) for other, score in scores.items()],
                                       "product_id long, other_product_id long, similarity double")
    matrix = spark.createDataFrame([(1, p, 1) for p in range(1, 8)], "customer_id long, product_id long, quantity long")
    top = recommend.top_similar_products(similarity, matrix).where("product_id = 1").orderBy("rank").collect()
    assert [row.recommended_product_id for row in top] == [4, 2, 3]
