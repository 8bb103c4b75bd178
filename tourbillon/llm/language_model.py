"""Log-probability of whole texts under a model of one to three words in a row.

The model is a weighted backoff automaton.  A state is what it remembers of the
words read so far: the last two words, the last one, or nothing (the root).  It
has an arc for each word that followed in training.  When there is none for the
next word, the failure arc leads to the state that remembers one word less, at a
price.  A text is read once from left to right: it starts in the state of a text
end, and the weights of all arcs on its way add up.

Weights come from counts c over the training rows:

* arc (h, w):  (c(h, w) + strength * p) / (c(h) + strength), where p is the
  probability of w in the next shorter state
* failure arc of h:  strength / (c(h) + strength)
* root:  p(w) = (c(w) - D) / N, and D * V / N for all unseen words together,
  with the discount D estimated from the words seen once and twice.

The probabilities after each state add up to one.  The automaton of a whole
corpus fits no single machine, so each block of documents receives exactly the
states and arcs that its own texts can meet.  Counts of single words and pairs
come first.  They settle many counts of three words: if a pair occurs in one
block only, so does every sequence that contains it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourbillon.llm.blocks import FAN_BITS, PACKET, answers, exchange, into_blocks, packets, range_bits
from tourbillon.llm.words import hash_words, mix, split_words

STRENGTH = 10.0

_END = np.uint64(0x656E64206F66)  # stands for the end of a text
_SCORES = ("id long, training boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double")


class _Grams:
    """Tokens of a block's texts and the sequences of one to three tokens that end at each.

    Every text is closed by the end token, and the end token of the text before
    is the first token's predecessor.  Three tokens are never taken across that
    border: ``inner`` tells where they are in one text.
    """

    def __init__(self, block: pa.Table):
        words = split_words(block["text"], lower=True)
        count = len(block)
        self.ends = words.first[1:] + np.arange(count)
        self.begins = np.concatenate(([0], self.ends[:-1] + 1))
        self.inner = np.ones(len(words.start) + count, dtype=bool)
        self.inner[self.ends] = False
        tokens = np.full(len(self.inner), _END)
        tokens[self.inner] = hash_words(words)
        self.inner[:] = True
        self.inner[self.begins] = False
        pairs = mix(np.roll(tokens, 1), tokens)
        # 56 bits of hash tell items apart; the low byte, their length in words, costs little when sent
        kind = lambda hashes, number: hashes & ~np.uint64(255) | np.uint64(number)
        self.short, at = np.unique(np.concatenate((kind(mix(tokens, tokens), 0), kind(pairs, 1))), return_inverse=True)
        self.word, self.pair = np.split(at, 2)
        self.triple = kind(mix(np.roll(tokens, 2), pairs), 2)
        self.training = np.repeat(block["training"].to_numpy(), self.ends - self.begins + 1)

    def short_counts(self) -> np.ndarray:
        """Training occurrences of the distinct words and pairs in this block."""
        weights = np.concatenate((self.training, self.training))
        return np.bincount(np.concatenate((self.word, self.pair)), weights=weights, minlength=len(self.short)).astype(np.int64)

    def long_counts(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct sequences of three, which one ends at each inner token, their counts here, and which to ask for.

        ``blocks`` tells how many blocks have each of the distinct words and pairs.
        """
        distinct, at = np.unique(self.triple[self.inner], return_inverse=True)
        here = np.bincount(at, weights=self.training[self.inner], minlength=len(distinct)).astype(np.int64)
        shared = blocks[self.pair] > 1
        asked = np.zeros(len(distinct), dtype=bool)
        asked[at] = (shared & np.roll(shared, 1))[self.inner]
        return distinct, at, here, asked


def _ask_short(bits: int):
    def ask(key: tuple, block: pa.Table) -> pa.Table:
        grams = _Grams(block)
        counts = grams.short_counts()
        return packets(key[0].as_py(), grams.short, np.column_stack((counts, np.ones_like(counts))), bits)
    return ask


def _ask_long(bits: int):
    def ask(key: tuple, block: pa.Table, replies: pa.Table) -> pa.Table:
        distinct, _, here, asked = _Grams(block).long_counts(answers(replies)[:, 1])
        return packets(key[0].as_py(), distinct[asked], here[asked][:, None], bits)
    return ask


def _word_statistics(hashes: np.ndarray, sums: np.ndarray) -> list[int]:
    """Training tokens, distinct words, and words seen once and twice."""
    words = sums[(hashes & np.uint64(255) == 0) & (sums[:, 0] > 0), 0]
    return [int(words.sum()), len(words), int((words == 1).sum()), int((words == 2).sum())]


def walk(begins: np.ndarray, sizes: np.ndarray, known: np.ndarray, arcs: np.ndarray, weights: np.ndarray,
         failures: np.ndarray) -> np.ndarray:
    """Sum of the weights that each text meets on its way through the automaton.

    States are told apart by how many words they remember: 0, 1 or 2.  For
    state s and token t, ``arcs[s, t]`` says if there is an arc, ``weights[s, t]``
    what it weighs, and ``failures[s, t]`` what it costs to leave without one.
    All texts take their n-th step together.
    """
    order = np.argsort(-sizes, kind="stable")
    first, size = begins[order], sizes[order]
    state, total = np.ones(len(order), np.int64), np.zeros(len(order))
    for step in range(size.max(initial=0)):
        live = np.searchsorted(-size, -step)  # texts that are longer than this
        token, now = first[:live] + step, state[:live]
        for remembered in (2, 1):
            stuck = (now == remembered) & ~arcs[remembered, token]
            total[:live] += stuck * failures[remembered, token]
            now = now - stuck
        total[:live] += weights[now, token]
        state[:live] = np.minimum(now + 1, 2) * known[token]
    scores = np.empty(len(order))
    scores[order] = total
    return scores


def _score(strength: float):
    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        grams = _Grams(block)
        rounds = [answers(replies.filter(pc.equal(replies["round"], i))) for i in (1, 2)]
        counts, blocks = rounds[0].T
        word, pair = counts[grams.word], counts[grams.pair]
        _, at, long, asked = grams.long_counts(blocks)
        long[asked] = rounds[1][:, 0]
        triple = np.zeros(len(word), np.int64)
        triple[grams.inner] = long[at]
        n, v, once, twice = replies["statistics"][0].as_py()
        discount = (once + 0.5) / (once + 2 * twice + 1)
        root = np.where(word > 0, word - discount, discount * v) / n if n else np.ones(len(word))
        history = np.roll(word, 1), np.roll(pair, 1)
        after_one = (pair + strength * root) / (history[0] + strength)
        after_two = (triple + strength * after_one) / (history[1] + strength)
        fail = [np.zeros(len(word)), *(np.log10(strength / (count + strength)) for count in history)]
        sizes = grams.ends - grams.begins + 1
        add = lambda values: np.add.reduceat(values, grams.begins)
        return pa.table({
            "id": block["id"], "training": block["training"],
            "n_tokens": pa.array(sizes, pa.int64()),
            "n_known": pa.array(add((word > 0).astype(np.int64))),
            "train_tokens": pa.array([n] * len(sizes), pa.int64()),
            "base_score": pa.array(add(np.log10((word + 1) / (n + v + 1)))),
            "score": pa.array(walk(grams.begins, sizes, word > 0, np.stack((word >= 0, pair > 0, triple > 0)),
                                   np.log10(np.stack((root, after_one, after_two))), np.stack(fail))),
        })
    return score


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                strength: float = STRENGTH, block_bytes: int = 8 << 20, fan_bits: int = FAN_BITS) -> DataFrame:
    """Score every row's whole text by a model of the rows where ``training`` is true.

    Returns id, training, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (add-one word model) and score (the
    automaton), both log10.  Only A-Z are lowered.  Null and empty texts hold
    just the end token; a null ``training`` counts as false; repeated rows are
    scored and counted each; without any training row every score is 0.
    """
    rows, count = into_blocks(docs, doc_id, text, block_bytes, training=F.coalesce(training, F.lit(False)))
    bits, blocks = range_bits(count, fan_bits), rows.groupBy("block")
    short = exchange(blocks.applyInArrow(_ask_short(bits), PACKET), count, summarize=_word_statistics, fan_bits=fan_bits)
    # dealt to blocks by an exchange of their own, which all uses below share
    dealt = lambda replies: replies.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")
    short = dealt(short)
    long = exchange(blocks.cogroup(short.groupBy("block")).applyInArrow(_ask_long(bits), PACKET), count, fan_bits=fan_bits)
    statistics = short.select(F.array(*[F.sum(F.get("summary", F.lit(i))) for i in range(4)])).scalar()
    replies = short.withColumn("round", F.lit(1)).union(dealt(long).withColumn("round", F.lit(2))).drop("summary")
    replies = replies.withColumn("statistics", statistics)
    return blocks.cogroup(replies.groupBy("block")).applyInArrow(_score(strength), _SCORES)
