"""Product recommendations from co-purchase quantities.

The customer x product matrix stays in long form.  Cosine similarity pairs
the products of each customer.  One customer can hold a large part of a
catalog, so baskets are cut into short pieces, and the pairs of pieces are
dealt over as many tasks as the number of product pairs needs.  Each task adds
up its pairs before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourbillon.session import pin

SCORE_DIGITS = 9
#: Products in one piece of a basket.
PIECE = 256
#: A sum takes about 100 bytes, so a task holds some 100 MB of them.
PAIRS_PER_TASK = 1_000_000


def purchase_matrix(item_facts: DataFrame) -> DataFrame:
    """Summed quantity per (customer, product); absent pairs mean 0."""
    return item_facts.groupBy("customer_id", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))


def purchase_matrix_wide(matrix: DataFrame, product_ids: list[int]) -> DataFrame:
    """One row per customer and one quantity column per given product, 0 where absent.

    Only for a short, explicit product list: the pivot values are fixed up
    front, so no pass over the data is needed to find them.
    """
    wide = matrix.groupBy("customer_id").pivot("product_id", list(product_ids)).agg(F.sum("quantity"))
    return wide.fillna(0, subset=[str(p) for p in product_ids])


def basket_pieces(cells: DataFrame, pairs_per_task: int = PAIRS_PER_TASK, piece: int = PIECE) -> DataFrame:
    """Each two pieces (``left``, ``right``) of a customer's basket, dealt over as many tasks as their pairs need."""
    baskets = pin(cells.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("product_id", "quantity"))).alias("items"))
        .where(F.size("items") > 1))
    size = F.size("items").cast("long")
    pairs = baskets.agg(F.coalesce(F.sum(size * (size - 1)), F.lit(0))).first()[0] // 2
    pieces = F.transform(F.sequence(F.lit(1), F.size("items"), F.lit(piece)),
                         lambda start: F.slice("items", start, piece))
    # a piece meets itself and the later ones
    met = (baskets.select("customer_id", pieces.alias("pieces"))
           .select("customer_id", "pieces", F.posexplode("pieces").alias("i", "left"))
           .select("customer_id", "i", "left", F.posexplode(F.slice("pieces", F.col("i") + 1, F.size("pieces")))
                   .alias("j", "right")))
    tasks = -(-pairs // pairs_per_task)
    return met.repartition(tasks, "customer_id", "i", "j") if tasks > 1 else met


def co_purchases(pieces: DataFrame) -> DataFrame:
    """Summed quantity products of each pair of products a < b that some customer holds both of."""
    return (pieces.select("right", F.explode("left").alias("x")).select("x", F.explode("right").alias("y"))
            .where(F.col("x.product_id") < F.col("y.product_id"))
            .groupBy(F.col("x.product_id").alias("a"), F.col("y.product_id").alias("b"))
            .agg(F.sum(F.col("x.quantity") * F.col("y.quantity")).alias("dot")))


def product_similarity(matrix: DataFrame) -> DataFrame:
    """Cosine similarity between products over customer quantities.

    One row per ordered pair with a non-zero dot product; both (a, b) and
    (b, a) are present.  Dot products and squared norms stay exact integers
    until the final division.
    """
    cells = matrix.where(F.col("quantity") != 0).select("customer_id", "product_id", "quantity")
    dots = co_purchases(basket_pieces(cells)).where(F.col("dot") != 0)
    norms = cells.groupBy("product_id").agg(
        F.sqrt(F.sum(F.col("quantity") * F.col("quantity")).cast("double")).alias("norm"))
    na = norms.select(F.col("product_id").alias("a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("product_id").alias("b"), F.col("norm").alias("nb"))
    scored = dots.join(F.broadcast(na), "a").join(F.broadcast(nb), "b").select(
        "a", "b", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("similarity"))
    both = F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"))))
    return scored.select(both.alias("p"), "similarity").select(
        "p.product_id", "p.other_product_id", "similarity")


def top_similar_products(similarity: DataFrame, matrix: DataFrame, k: int = 3) -> DataFrame:
    """For each product of the matrix, its ``k`` most similar other products.

    Candidates are all other matrix products, scored by similarity or 0 when
    the pair is absent; ties (after rounding to 9 decimals) go to the lower
    id.  Zero-score candidates are generated only for products with fewer
    than ``k`` positive partners: the lowest ids that are not partners, found
    by an equi-join against the catalog numbered in id order, so no product
    x product cross join is ever built.

    Only pairs that can be among the best are ranked: with the partners of a
    product dealt into ``k`` groups, the lowest of the groups' best scores is
    reached by at least ``k`` partners.
    """
    sold = matrix.select("product_id").distinct()
    # one row per sold product: bounded by the catalog
    numbered = sold.select("product_id", F.row_number().over(Window.orderBy("product_id")).alias("idx"))
    present = similarity.select(
        "product_id", F.col("other_product_id").alias("recommended_product_id"),
        F.col("similarity").alias("similarity_score"))
    # tables with one row per product are sent to the pairs, so that no pair is moved to meet them
    present = (present.join(F.broadcast(sold), "product_id", "left_semi")
               .join(F.broadcast(sold.select(F.col("product_id").alias("recommended_product_id"))),
                     "recommended_product_id", "left_semi")
               .select("product_id", "recommended_product_id", "similarity_score"))
    score, group = F.col("similarity_score"), F.pmod(F.hash("recommended_product_id"), F.lit(k))
    digit = 10.0 ** -SCORE_DIGITS
    stats = pin(present.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("partners"), F.count_if(score > digit / 2).alias("positive"),
        F.array_min(F.array(*[F.coalesce(F.max(F.when(group == i, score)), F.lit(float("-inf"))) for i in range(k)]))
        .alias("enough")))
    needy = (sold.join(stats, "product_id", "left")
             .select("product_id",
                     F.coalesce("partners", F.lit(0)).alias("partners"),
                     F.coalesce("positive", F.lit(0)).alias("positive"))
             .where(F.col("positive") < k))
    # the first (k - positive) non-partners lie within the first k + partners + 1 ids
    reach = needy.select(
        "product_id", "positive",
        F.explode(F.sequence(F.lit(1), (F.lit(k) + F.col("partners") + 1).cast("int"))).alias("idx"))
    pads = (reach.join(numbered.select(F.col("product_id").alias("recommended_product_id"), "idx"), "idx")
            .where(F.col("recommended_product_id") != F.col("product_id"))
            .join(present.join(F.broadcast(needy), "product_id", "left_semi")
                  .select("product_id", "recommended_product_id"),
                  ["product_id", "recommended_product_id"], "left_anti")
            .select("product_id", "recommended_product_id", F.lit(0.0).alias("similarity_score")))
    candidates = (present.join(F.broadcast(stats.select("product_id", "enough")), "product_id")
                  .where(score >= F.col("enough") - 2 * digit)  # ranks are by rounded scores
                  .select("product_id", "recommended_product_id", "similarity_score"))
    ordered = Window.partitionBy("product_id").orderBy(
        F.bround("similarity_score", SCORE_DIGITS).desc(), F.col("recommended_product_id").asc())
    ranked = candidates.unionByName(pads).withColumn("rank", F.row_number().over(ordered))
    return ranked.where(F.col("rank") <= k).select(
        "product_id", "recommended_product_id", F.col("rank").cast("int"), "similarity_score")


def customer_recommendations(matrix: DataFrame, recs: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` products a customer does not own, by summed similarity to owned ones.

    The recommendation table has at most k rows per product; where it is
    small, adaptive execution spares the matrix side the shuffle.
    """
    owned = matrix.select("customer_id", "product_id")
    edges = recs.select("product_id", F.col("recommended_product_id").alias("candidate"), "similarity_score")
    reached = owned.join(edges, "product_id").select("customer_id", "candidate", "similarity_score")
    fresh = reached.join(owned.select("customer_id", F.col("product_id").alias("candidate")),
                         ["customer_id", "candidate"], "left_anti")
    scored = (fresh.groupBy("customer_id", "candidate")
              .agg(F.sum("similarity_score").alias("score"))
              .where(F.col("score") > 0))
    ordered = Window.partitionBy("customer_id").orderBy(
        F.bround("score", SCORE_DIGITS).desc(), F.col("candidate").asc())
    ranked = scored.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= n)
    return ranked.select("customer_id", F.col("rank").cast("int"),
                         F.col("candidate").alias("product_id"), "score")


def cross_sell_summary(rfm: DataFrame, customer_recs: DataFrame, recs: DataFrame) -> DataFrame:
    """Share of repeat buyers with a recommendation, and the strongest pairing.

    The strongest pairing has the highest score, then the lower product id,
    then the lower recommended id; its fields are scalar subqueries over the
    recommendation table.
    """
    repeat = rfm.where(F.col("frequency") >= 2).select("customer_id")
    with_recs = customer_recs.select("customer_id").distinct().withColumn("_has", F.lit(True))
    counts = repeat.join(with_recs, "customer_id", "left").agg(
        F.count(F.lit(1)).alias("repeat_buyers"),
        F.count_if(F.col("_has").isNotNull()).alias("covered"))
    best = recs.agg(F.max_by(
        F.struct("product_id", "recommended_product_id", "similarity_score"),
        F.struct(F.col("similarity_score"), (-F.col("product_id")).alias("p"),
                 (-F.col("recommended_product_id")).alias("r"))).alias("best"))
    return counts.select(
        "repeat_buyers", "covered",
        F.try_divide(F.col("covered").cast("double"), F.col("repeat_buyers").cast("double")).alias("share"),
        best.select("best.product_id").scalar().alias("from_product_id"),
        best.select("best.recommended_product_id").scalar().alias("to_product_id"),
        best.select("best.similarity_score").scalar().alias("similarity_score"),
    )


# Reference SQL (DuckDB) over the raw tables.

PURCHASE_MATRIX_SQL = """
SELECT o.customer_id, i.product_id, coalesce(sum(i.quantity), 0)::BIGINT AS quantity
FROM order_items i JOIN shop_orders o ON i.order_id = o.id JOIN products p ON i.product_id = p.id
GROUP BY 1, 2
"""

PRODUCT_SIMILARITY_SQL = f"""
WITH m AS ({PURCHASE_MATRIX_SQL}),
c AS (SELECT * FROM m WHERE quantity <> 0),
n AS (SELECT product_id, sqrt(sum(quantity * quantity)::DOUBLE) AS norm FROM c GROUP BY 1),
d AS (SELECT x.product_id AS a, y.product_id AS b, sum(x.quantity * y.quantity) AS dot
      FROM c x JOIN c y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
      GROUP BY 1, 2 HAVING sum(x.quantity * y.quantity) <> 0)
SELECT d.a AS product_id, d.b AS other_product_id, d.dot / (na.norm * nb.norm) AS similarity
FROM d JOIN n na ON na.product_id = d.a JOIN n nb ON nb.product_id = d.b
"""

TOP_SIMILAR_PRODUCTS_SQL = f"""
WITH s AS ({PRODUCT_SIMILARITY_SQL}),
sold AS (SELECT DISTINCT product_id FROM ({PURCHASE_MATRIX_SQL})),
cand AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, coalesce(s.similarity, 0.0) AS similarity_score
  FROM sold a JOIN sold b ON a.product_id <> b.product_id
  LEFT JOIN s ON s.product_id = a.product_id AND s.other_product_id = b.product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY round_even(similarity_score, 9) DESC, recommended_product_id) AS rank
      FROM cand)
SELECT product_id, recommended_product_id, rank::INT AS rank, similarity_score FROM r WHERE rank <= 3
"""

CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH m AS ({PURCHASE_MATRIX_SQL}), t AS ({TOP_SIMILAR_PRODUCTS_SQL}),
sc AS (SELECT m.customer_id, t.recommended_product_id AS product_id, sum(t.similarity_score) AS score
       FROM m JOIN t ON t.product_id = m.product_id
       WHERE NOT EXISTS (SELECT 1 FROM m o WHERE o.customer_id = m.customer_id
                                              AND o.product_id = t.recommended_product_id)
       GROUP BY 1, 2 HAVING sum(t.similarity_score) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round_even(score, 9) DESC, product_id) AS rank
      FROM sc)
SELECT customer_id, rank::INT AS rank, product_id, score FROM r WHERE rank <= 3
"""

CROSS_SELL_SUMMARY_SQL = f"""
WITH rfm AS (SELECT customer_id, count(*) AS frequency FROM shop_orders WHERE created_at IS NOT NULL
             GROUP BY customer_id),
rep AS (SELECT customer_id FROM rfm WHERE frequency >= 2),
cov AS (SELECT DISTINCT customer_id FROM ({CUSTOMER_RECOMMENDATIONS_SQL})),
t AS ({TOP_SIMILAR_PRODUCTS_SQL}),
best AS (SELECT * FROM t ORDER BY similarity_score DESC, product_id, recommended_product_id LIMIT 1)
SELECT (SELECT count(*) FROM rep)::BIGINT AS repeat_buyers,
       (SELECT count(*) FROM rep WHERE customer_id IN (SELECT customer_id FROM cov))::BIGINT AS covered,
       CASE WHEN (SELECT count(*) FROM rep) = 0 THEN NULL
            ELSE (SELECT count(*) FROM rep WHERE customer_id IN (SELECT customer_id FROM cov))::DOUBLE
                 / (SELECT count(*) FROM rep) END AS share,
       (SELECT product_id FROM best) AS from_product_id,
       (SELECT recommended_product_id FROM best) AS to_product_id,
       (SELECT similarity_score FROM best) AS similarity_score
"""
