"""Browser cart replay: the lines each session holds at the end of its log.

A line is keyed by (session, product).  Only the actions after the line's
last reset matter, where a reset is the session's last ``checkout`` or the
line's last ``remove``; both are grouped maxima, combined map-side.

What remains per line is a walk of add / inc / dec on the quantity q >= 0:
add takes q to q + 1, inc does so only when q > 0, and dec takes q to
max(q - 1, 0).  Each action is a function of q, and any run of them is
described by four numbers: the result when starting empty (``start``), the
net change while q stays positive (``net``), the lowest running change
(``low``; the walk from q > 0 empties the line exactly when q + low <= 0,
and from then on it agrees with the walk from empty), and the price of the
add that created the line in the walk from empty.  Two runs compose in
closed form, so a line's history is folded in bounded chunks of sequence
numbers and the chunk summaries are folded again, level by level: no group
ever holds more than ``FANOUT`` entries, however long one line's history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourbillon.operators.ordering import running_totals
from tourbillon.session import pin

LINE_ACTIONS = ("add", "inc", "dec")
# Entries folded together per group and level.
FANOUT = 1024
# Stands for "never empties" in the lowest running change.
_NEVER = 2 ** 62


def _summary(start, net, low, price) -> Column:
    return F.struct(F.lit(start).cast("bigint").alias("start") if not isinstance(start, Column)
                    else start.cast("bigint").alias("start"),
                    (net if isinstance(net, Column) else F.lit(net)).cast("bigint").alias("net"),
                    (low if isinstance(low, Column) else F.lit(low)).cast("bigint").alias("low"),
                    (price if isinstance(price, Column) else F.lit(price)).cast("decimal(18,2)")
                    .alias("price"))


def action_summary(action: Column, price: Column) -> Column:
    """The four numbers of a single add, inc, dec or remove; a remove empties the line from any quantity."""
    return (F.when(action == "add", _summary(1, 1, 1, price))
            .when(action == "remove", _summary(0, 0, -_NEVER, None))
            .when(action == "inc", _summary(0, 1, 1, None))
            .otherwise(_summary(0, -1, -1, None)))


def compose(a: Column, b: Column) -> Column:
    """The summary of run ``a`` followed by run ``b``."""
    restarts = (a["start"] == 0) | (a["start"] + b["low"] <= 0)
    return _summary(
        F.when(restarts, b["start"]).otherwise(a["start"] + b["net"]),
        a["net"] + b["net"],
        F.least(a["low"], a["net"] + b["low"]),
        F.when(restarts, b["price"]).otherwise(a["price"]))


def _fold_level(steps: DataFrame) -> DataFrame:
    """Fold entries of each (session, product, seq // FANOUT) in seq order."""
    bucket = F.floor(F.col("seq") / FANOUT).cast("bigint")
    grouped = steps.groupBy("session_id", "product_id", bucket.alias("seq")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("seq").alias("k"), F.col("summary").alias("v"))))
        .alias("entries"))
    identity = _summary(0, 0, _NEVER, None)
    return grouped.select("session_id", "product_id", "seq",
                          F.aggregate("entries", identity, lambda acc, e: compose(acc, e["v"]))
                          .alias("summary"))


def cart_lines(actions: DataFrame) -> DataFrame:
    """Lines left in each session's cart, with quantity and the creating price."""
    # a largest seq is the same with or without repeated rows
    final_checkout = (actions.where(F.col("action") == "checkout").groupBy("session_id")
                      .agg(F.max("seq").alias("final_checkout")))
    last_remove = (actions.where((F.col("action") == "remove") & F.col("product_id").isNotNull())
                   .groupBy("session_id", "product_id").agg(F.max("seq").alias("last_remove")))
    live = (actions.where(F.col("product_id").isNotNull() & F.col("action").isin(*LINE_ACTIONS))
            .join(final_checkout, "session_id", "left")
            .join(last_remove, ["session_id", "product_id"], "left")
            .where((F.col("final_checkout").isNull() | (F.col("seq") > F.col("final_checkout")))
                   & (F.col("last_remove").isNull() | (F.col("seq") > F.col("last_remove")))))
    live = pin(live.select("session_id", "product_id", "seq", "action", "unit_price")
               .dropDuplicates(["session_id", "seq"]))
    bounds = live.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    steps = live.select("session_id", "product_id",
                        (F.col("seq") - F.lit(bounds["lo"] or 0)).alias("seq"),
                        action_summary(F.col("action"), F.col("unit_price")).alias("summary"))
    span = (bounds["hi"] - bounds["lo"]) if bounds["hi"] is not None else 0
    levels = 1
    while FANOUT ** levels <= span:
        levels += 1
    for _ in range(levels):
        steps = _fold_level(steps)
    return steps.where(F.col("summary.start") > 0).select(
        "session_id", "product_id", F.col("summary.start").alias("qty"),
        F.col("summary.price").alias("unit_price"))


def cart_totals(lines: DataFrame) -> DataFrame:
    """Item count and priced value of each open cart."""
    return lines.groupBy("session_id").agg(
        F.sum("qty").cast("bigint").alias("item_count"),
        F.coalesce(F.sum(F.when(F.col("unit_price").isNotNull(), F.col("qty") * F.col("unit_price"))),
                   F.lit(0)).cast("decimal(38,2)").alias("cart_total"))


_LINE = ("session_id", "product_id", "round")
_STATES = "array<struct<seq: bigint, state: struct<start: bigint, net: bigint, low: bigint, price: decimal(18,2)>>>"


def _entry_states(steps: DataFrame, levels: int) -> DataFrame:
    """Bounded chunks of each line's steps, in order, with the state in which the chunk finds the line.

    Chunks are summed up level by level; the states then pass down from the
    whole history to its parts.
    """
    chunk = F.floor(F.col("seq") / FANOUT).cast("bigint")

    def gather(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_LINE, chunk.alias("seq")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("seq").alias("k"), F.col("summary").alias("v")))).alias("entries"))

    empty = _summary(0, 0, _NEVER, None)
    chunks = [gather(steps)]
    for _ in range(levels - 1):
        folded = F.aggregate("entries", empty, lambda acc, e: compose(acc, e["v"]))
        chunks.append(gather(chunks[-1].select(*_LINE, "seq", folded.alias("summary"))))
    found = chunks.pop().withColumn("state", empty)
    while chunks:
        before = F.aggregate(
            "entries", F.struct(F.col("state").alias("state"), F.array().cast(_STATES).alias("seen")),
            lambda acc, e: F.struct(compose(acc["state"], e["v"]).alias("state"), F.concat(acc["seen"], F.array(
                F.struct(e["k"].alias("seq"), acc["state"].alias("state"))).cast(_STATES)).alias("seen")))
        states = found.select(*_LINE, F.explode(before["seen"]).alias("e")).select(*_LINE, "e.seq", "e.state")
        found = chunks.pop().join(states, [*_LINE, "seq"])
    return found


def cart_outcomes(actions: DataFrame) -> DataFrame:
    """What became of the units put in carts, per product.

    A unit enters with each add, and each inc of a line in the cart.  It is
    bought if a checkout finds it there, removed by a dec or remove, and
    otherwise abandoned.  Abandoned units are priced like cart lines.
    """
    known = actions.where((F.col("action") == "checkout") | (
        F.col("product_id").isNotNull() & F.col("action").isin(*LINE_ACTIONS, "remove")))
    known = known.dropDuplicates(["session_id", "seq"]).withColumn("checkout", (F.col("action") == "checkout").cast("int"))
    # checkouts before an action tell apart the carts that a session fills one after another
    carts = pin(running_totals(known, ["seq"], ["checkout"], ["session_id"], suffix="s_before"))
    checkouts = carts.groupBy("session_id").agg(F.sum("checkout").alias("checkouts"))
    bounds = carts.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    span = bounds["hi"] - bounds["lo"] if bounds["hi"] is not None else 0
    levels = 1
    while FANOUT ** levels <= span:
        levels += 1
    steps = carts.where("checkout = 0").select(
        "session_id", "product_id", F.col("checkouts_before").alias("round"),
        (F.col("seq") - F.lit(bounds["lo"] or 0)).alias("seq"),
        action_summary(F.col("action"), F.col("unit_price")).alias("summary"))

    def walk(acc: Column, entry: Column) -> Column:
        step = entry["v"]
        enters = (step["start"] == 1) | ((step["net"] == 1) & (acc["state"]["start"] > 0))
        return F.struct(compose(acc["state"], step).alias("state"), (acc["added"] + enters.cast("bigint")).alias("added"))

    value = lambda state: F.coalesce(state["start"] * state["price"], F.lit(0)).cast("decimal(38,2)")
    walked = _entry_states(steps, levels).select(*_LINE, "state", F.aggregate(
        "entries", F.struct(F.col("state").alias("state"), F.lit(0).cast("bigint").alias("added")), walk).alias("end"))
    # what a line holds at its end is the sum of the changes over its chunks
    lines = walked.groupBy(*_LINE).agg(
        F.sum("end.added").alias("added"), F.sum(F.col("end.state.start") - F.col("state.start")).alias("held"),
        F.sum(value(F.col("end.state")) - value(F.col("state"))).alias("value"))
    is_open = F.col("round") == F.col("checkouts")
    sessions = lines.join(checkouts, "session_id").groupBy("product_id", "session_id").agg(
        F.sum("added").alias("added"), F.sum(F.when(is_open, 0).otherwise(F.col("held"))).alias("bought"),
        F.sum(F.when(is_open, F.col("held")).otherwise(0)).alias("abandoned"),
        F.sum(F.when(is_open, F.col("value")).otherwise(0)).alias("value"))
    total = lambda column: F.sum(column).cast("bigint")
    return sessions.where("added > 0").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sessions"), total("added").alias("units_added"), total("bought").alias("units_bought"),
        (total("added") - total("bought") - total("abandoned")).alias("units_removed"),
        total("abandoned").alias("units_abandoned"), F.sum("value").cast("decimal(38,2)").alias("abandoned_value"))


# Reference SQL (DuckDB): a recursive walk per line after its last reset.

CART_LINES_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT ON (session_id, seq) * FROM cart_actions),
fc AS (SELECT session_id, max(seq) AS fc FROM d WHERE action = 'checkout' GROUP BY session_id),
lr AS (SELECT session_id, product_id, max(seq) AS lr FROM d
       WHERE action = 'remove' AND product_id IS NOT NULL GROUP BY session_id, product_id),
live AS (
  SELECT d.session_id, d.product_id, d.seq, d.action, d.unit_price,
         row_number() OVER (PARTITION BY d.session_id, d.product_id ORDER BY d.seq) AS k
  FROM d LEFT JOIN fc USING (session_id) LEFT JOIN lr USING (session_id, product_id)
  WHERE d.product_id IS NOT NULL AND d.action IN ('add', 'inc', 'dec')
    AND (fc.fc IS NULL OR d.seq > fc.fc) AND (lr.lr IS NULL OR d.seq > lr.lr)),
walk AS (
  SELECT session_id, product_id, k,
         CASE WHEN action = 'add' THEN 1 ELSE 0 END::BIGINT AS qty,
         CASE WHEN action = 'add' THEN unit_price END AS price
  FROM live WHERE k = 1
  UNION ALL
  SELECT w.session_id, w.product_id, l.k,
         CASE WHEN l.action = 'add' THEN w.qty + 1
              WHEN l.action = 'inc' AND w.qty > 0 THEN w.qty + 1
              WHEN l.action = 'dec' AND w.qty > 0 THEN w.qty - 1 ELSE w.qty END,
         CASE WHEN l.action = 'add' AND w.qty = 0 THEN l.unit_price
              WHEN l.action = 'dec' AND w.qty = 1 THEN NULL ELSE w.price END
  FROM walk w JOIN live l ON l.session_id = w.session_id AND l.product_id = w.product_id AND l.k = w.k + 1),
last AS (SELECT session_id, product_id, max(k) AS k FROM live GROUP BY ALL)
SELECT w.session_id, w.product_id, w.qty, w.price AS unit_price
FROM walk w JOIN last USING (session_id, product_id, k) WHERE w.qty > 0
"""

CART_TOTALS_SQL = f"""
SELECT session_id, sum(qty)::BIGINT AS item_count,
       coalesce(sum(qty * unit_price) FILTER (WHERE unit_price IS NOT NULL), 0)::DECIMAL(38,2) AS cart_total
FROM ({CART_LINES_SQL}) GROUP BY session_id
"""

CART_OUTCOMES_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT ON (session_id, seq) * FROM cart_actions),
r AS (SELECT *, count(*) FILTER (WHERE action = 'checkout') OVER (PARTITION BY session_id ORDER BY seq) AS round,
             count(*) FILTER (WHERE action = 'checkout') OVER (PARTITION BY session_id) AS rounds FROM d),
steps AS (SELECT *, row_number() OVER (PARTITION BY session_id, product_id, round ORDER BY seq) AS k
          FROM r WHERE product_id IS NOT NULL AND action IN ('add', 'inc', 'dec', 'remove')),
walk AS (
  SELECT session_id, product_id, round, rounds, k, (action = 'add')::BIGINT AS qty, (action = 'add')::BIGINT AS added,
         0::BIGINT AS removed, CASE WHEN action = 'add' THEN unit_price END AS price
  FROM steps WHERE k = 1
  UNION ALL
  SELECT w.session_id, w.product_id, w.round, w.rounds, s.k,
         CASE WHEN s.action = 'remove' THEN 0 WHEN s.action = 'add' THEN w.qty + 1 WHEN w.qty = 0 THEN 0
              WHEN s.action = 'inc' THEN w.qty + 1 ELSE w.qty - 1 END,
         w.added + (s.action = 'add' OR s.action = 'inc' AND w.qty > 0)::BIGINT,
         w.removed + CASE WHEN s.action = 'remove' THEN w.qty WHEN s.action = 'dec' AND w.qty > 0 THEN 1 ELSE 0 END,
         CASE WHEN s.action = 'add' AND w.qty = 0 THEN s.unit_price ELSE w.price END
  FROM walk w JOIN steps s ON s.session_id = w.session_id AND s.product_id = w.product_id
                          AND s.round = w.round AND s.k = w.k + 1),
ends AS (SELECT * FROM walk QUALIFY k = max(k) OVER (PARTITION BY session_id, product_id, round))
SELECT product_id, count(DISTINCT session_id) FILTER (WHERE added > 0) AS sessions, sum(added)::BIGINT AS units_added,
       coalesce(sum(qty) FILTER (WHERE round < rounds), 0)::BIGINT AS units_bought, sum(removed)::BIGINT AS units_removed,
       coalesce(sum(qty) FILTER (WHERE round = rounds), 0)::BIGINT AS units_abandoned,
       coalesce(sum(qty * price) FILTER (WHERE round = rounds), 0)::DECIMAL(38,2) AS abandoned_value
FROM ends GROUP BY product_id HAVING sum(added) > 0
"""
