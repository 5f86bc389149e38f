"""Document fingerprints made of closed syncmers (Edgar 2021), from built-in functions alone.

A text is read as a string of symbols. A run of ``k`` symbols is an *anchor* if the smallest of its substrings of
``s`` symbols, by hash, lies at its start or its end. The choice looks at nothing outside the run, so a passage has
the same anchors in whatever text it stands. About ``2 / (k - s + 1)`` of all runs are anchors, and they are at most
``k - s`` apart: texts that share ``2 * k - s - 1`` symbols in a row share an anchor.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    get,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from airside.llm.hot_keys import salted_join
from airside.llm.ring import Ring

# Patterns of one symbol. In Thai, Lao, Chinese and Japanese, which put no spaces between words, it is a character.
WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{3000}-\x{9FFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row, however often ``use`` reads it."""
    return transform(array(value), lambda bound: use(bound))[0]


@dataclass(frozen=True)
class Syncmers:
    """The lengths of an anchor and of the substrings that choose it, and what counts as a symbol."""

    k: int = 6
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k - 1:
            raise ValueError("s must be from 1 to k - 2")

    def anchors(self, text: Column) -> Column:
        """The fingerprint of a whole text: an array of the ``position``, from 0, and ``hash`` of its anchors.

        A text too short to have one is its own single anchor. Null, empty and blank texts are alike in that.
        """
        return _evaluate_once(
            regexp_extract_all(coalesce(text, lit("")), lit(self.symbol), 0),
            self._of_symbols,
        )

    def _of_symbols(self, symbols: Column) -> Column:
        last = self.k - self.s
        whole = array(struct(lit(0).alias("position"), xxhash64(symbols).alias("hash")))

        def rank(symbol: Column, at: Column) -> Column:
            return xxhash64(
                symbol, *[get(symbols, at + step) for step in range(1, self.s)]
            )

        def choose(ranks: Column) -> Column:
            def is_closed(at: Column) -> Column:
                inner = [ranks[at + step] for step in range(1, last)]
                return least(ranks[at], ranks[at + last]) <= (
                    least(*inner) if inner[1:] else inner[0]
                )

            def anchor(at: Column) -> Column:
                covering = [
                    ranks[at + step] for step in [*range(0, last, self.s), last]
                ]
                return struct(at.alias("position"), xxhash64(*covering).alias("hash"))

            return transform(
                F.filter(sequence(lit(0), size(symbols) - self.k), is_closed), anchor
            )

        chosen = when(
            size(symbols) >= self.k, _evaluate_once(transform(symbols, rank), choose)
        )
        return _evaluate_once(
            chosen, lambda found: when(size(found) > 0, found).otherwise(whole)
        )


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity, from 0 to 1, of two arrays of distinct anchor hashes."""
    return _evaluate_once(
        size(array_intersect(one, other)),
        lambda common: common / (size(one) + size(other) - common),
    )


def with_fingerprints(
    documents: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add, or replace, the ``anchors`` of each row's ``text``. Rows are handled one by one, with no shuffle."""
    return documents.withColumn("anchors", syncmers.anchors(col("text")))


def compare_revisions(ring: Ring, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Measure how much of each ``text`` survives in its ``edited_text``, with the next document as a control.

    Adds ``fingerprint`` and ``edited_fingerprint``, the distinct anchor hashes in order of appearance, and the
    first one's likeness to the second and to the next document's: ``near_edited`` and ``near_next``.
    """

    def hashes(text: str) -> Column:
        return array_distinct(syncmers.anchors(col(text))["hash"])

    rows = (
        ring.with_column("fingerprint", hashes("text"))
        .with_next("fingerprint", "next_fingerprint")
        .rows()
    )
    own = col("fingerprint")
    return (
        rows.withColumn("edited_fingerprint", hashes("edited_text"))
        .withColumn("near_edited", jaccard_similarity(own, col("edited_fingerprint")))
        .withColumn("near_next", jaccard_similarity(own, col("next_fingerprint")))
        .drop("next_fingerprint")
    )


def find_copied_passages(
    documents: DataFrame, syncmers: Syncmers = Syncmers(), min_anchors: int = 3
) -> DataFrame:
    """Locate what documents share with earlier ones, by anchors that recur at a constant shift.

    Each anchor is matched with its first occurrence only, by ``doc_id`` and position, so a passage in a million
    documents makes a million rows. Returns ``doc_id``, the symbols from ``start`` up to ``end``, ``n_anchors``, and
    the earlier document's ``origin_id`` and ``origin_start``. Rows without id or text are left out, and repeated
    rows count once.
    """
    named = documents.where(
        col("doc_id").isNotNull() & col("text").rlike(syncmers.symbol)
    )
    anchors = named.select("doc_id", inline(syncmers.anchors(col("text")))).distinct()
    origins = anchors.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("origin")
    )
    matches = salted_join(anchors, origins, "hash", "doc_id").where(
        "origin.doc_id < doc_id"
    )
    shift = (col("origin.position") - col("position")).alias("shift")
    passages = matches.groupBy(
        "doc_id", col("origin.doc_id").alias("origin_id"), shift
    ).agg(
        F.min("position").alias("start"),
        (F.max("position") + syncmers.k).alias("end"),
        count("*").alias("n_anchors"),
    )
    return passages.where(col("n_anchors") >= min_anchors).select(
        "doc_id",
        "start",
        "end",
        "n_anchors",
        "origin_id",
        (col("start") + col("shift")).alias("origin_start"),
    )
