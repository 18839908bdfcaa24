"""Finding benchmark passages in training documents with a positional inverted index.

The index holds a posting (document, position) for every place in the corpus
where a word of any benchmark item stands. It is stored once in the shared
checkpoint folder, in the order of the documents, and answers two questions:

* exact phrases: where does a document repeat so many consecutive words of an
  item? Every such phrase is searched by its two rarest words. Their postings,
  shifted back by the word's offset in the item, must meet at the same place;
  only there are the item's other words looked up.
* proximity: in which documents do the two rarest words of an item stand close
  to each other? This also finds items whose words were changed or reordered.

Only benchmark words get postings, because no other word can be part of a
match. All steps are DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END = " "  # stands behind the last word of each document; no word holds a space
RAREST = 2  # words of a phrase whose postings must meet before the others are looked up
BROADCAST_ROWS = 1_000_000  # tables made from the benchmark are broadcast up to this many rows, else shuffled


@dataclass(frozen=True)
class PositionalIndex:
    """``terms`` (word, term) and ``postings`` (doc, pos, term); a document's end mark has its number of words as pos."""

    terms: DataFrame
    postings: DataFrame

    def lengths(self) -> DataFrame:
        """(doc, n_words) of every document."""
        end = self.terms.where(F.col("word") == END).first()["term"]
        return self.postings.where(F.col("term") == end).select("doc", F.col("pos").cast("long").alias("n_words"))


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, ASCII letters in lower case and characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def item_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, item_id, at, word, length): the words of each row of the benchmark, which ``item`` numbers."""
    rows = items.select(F.monotonically_increasing_id().alias("item"), F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("words"))
    rows = rows.select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("at", "word"))
    return materialize(rows, "benchmark-words")


def build_index(docs: DataFrame, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PositionalIndex:
    """Index the places in ``docs`` of all words in the column ``word`` of ``words``."""
    terms = words.select("word").distinct().unionByName(words.sparkSession.createDataFrame([(END,)], "word string"))
    terms = materialize(terms.select("word", F.monotonically_increasing_id().alias("term")), "index-terms")
    placed = docs.select(
        F.col(id_col).alias("doc"), F.posexplode(F.array_append(words_of(F.col(text_col)), F.lit(END))).alias("pos", "word")
    )
    postings = placed.join(_small(terms), "word").select("doc", "pos", "term")
    return PositionalIndex(terms, materialize(postings, "index-postings"))


def item_terms(index: PositionalIndex, words: DataFrame) -> DataFrame:
    """(item, at, term, length, n) of the words of items, with how often the corpus has each word."""
    frequency = index.postings.groupBy("term").agg(F.count("*").alias("n"))
    frequency = frequency.withColumnRenamed("term", "_term")
    placed = words.join(_small(index.terms), "word").select("item", "at", "term", "length")
    placed = placed.join(frequency, F.col("term") == F.col("_term"), "left")
    return materialize(placed.select("item", "at", "term", "length", F.coalesce("n", F.lit(0)).alias("n")), "item-terms")


def phrase_matches(index: PositionalIndex, placed: DataFrame, phrase_words: int) -> DataFrame:
    """(doc, item, start, stop): the longest runs of an item's words that a document repeats.

    A run has at least ``phrase_words`` words, or all of a shorter item, and
    covers the document's words from ``start`` up to ``stop``. ``placed`` comes
    from :func:`item_terms`.
    """
    last_start = F.greatest(F.col("length") - phrase_words, F.lit(0))
    starts = F.sequence(F.greatest(F.col("at") - phrase_words + 1, F.lit(0)), F.least("at", last_start))
    phrase = Window.partitionBy("item", "start").orderBy("n", "term", "at")
    rarest = (
        placed.withColumn("start", F.explode(starts))
        .withColumn("rank", F.row_number().over(phrase))
        .where(F.col("rank") <= RAREST)
        .select("item", "at", "term", F.least("length", F.lit(RAREST)).alias("needed"))
        .distinct()
    )
    met = (
        index.postings.join(_small(rarest), "term")
        .groupBy("doc", "item", (F.col("pos") - F.col("at")).alias("shift"), "needed")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where((F.col("needed") == 1) | (F.col("first") < F.col("last")))
        .select("doc", "item", "shift")
    )
    expected = met.join(_small(placed), "item").select(
        F.col("doc").alias("_doc"), F.col("term").alias("_term"), (F.col("shift") + F.col("at")).alias("_pos"), "item", "at", "shift", "length"
    )
    same_place = (F.col("doc") == F.col("_doc")) & (F.col("pos") == F.col("_pos")) & (F.col("term") == F.col("_term"))
    found = index.postings.join(expected, same_place).select("doc", "item", "shift", "at", "length").distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("at"))
    return (
        found.withColumn("run", run)
        .groupBy("doc", "item", "shift", "run", "length")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where(F.col("last") - F.col("first") + 1 >= F.least("length", F.lit(phrase_words)))
        .select("doc", "item", (F.col("shift") + F.col("first")).alias("start"), (F.col("shift") + F.col("last") + 1).alias("stop"))
    )


def proximity_matches(index: PositionalIndex, pairs: DataFrame, distance: int) -> DataFrame:
    """(doc, first, second, at_first, at_second): where two words stand at most ``distance`` words apart.

    ``pairs`` has columns ``first`` and ``second``, both words of the index.
    Positions are matched by stretches of ``distance`` words, so the work
    grows with the postings and not with their products.
    """
    stretch = F.floor(F.col("pos") / distance)
    side = lambda name: index.postings.join(index.terms.withColumnRenamed("word", name), "term")
    one = side("first").join(pairs.distinct(), "first").select("doc", "first", "second", F.col("pos").alias("at_first"), stretch.alias("near"))
    two = side("second").select(
        "doc", "second", F.col("pos").alias("at_second"), F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("near")
    )
    apart = F.abs(F.col("at_first") - F.col("at_second"))
    near = one.join(two, ["doc", "second", "near"]).where((apart <= distance) & (apart > 0))
    return near.select("doc", "first", "second", "at_first", "at_second").distinct()


def near_items(index: PositionalIndex, placed: DataFrame, distance: int) -> DataFrame:
    """(doc, item) where the two rarest different words of an item stand at most ``distance`` words apart.

    Of equally rare words the one that comes first in the item counts as rarer,
    and words that no document has are passed over; items with fewer than two
    others match nowhere. Each place is compared with the one before it only,
    which is enough: between two different words that are near there is a pair
    of neighbours that are nearer.
    """
    rarest = Window.partitionBy("item").orderBy("n", "first")
    words = placed.where("n > 0").groupBy("item", "term", "n").agg(F.min("at").alias("first"))
    words = words.withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
    along = Window.partitionBy("doc", "item").orderBy("pos")
    places = index.postings.join(_small(words.select("item", "term")), "term")
    places = places.withColumns({"before": F.lag("term").over(along), "apart": F.col("pos") - F.lag("pos").over(along)})
    return places.where((F.col("before") != F.col("term")) & (F.col("apart") <= distance)).select("doc", "item").distinct()


def contamination(
    docs: DataFrame,
    items: DataFrame,
    phrase_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    distance: int | None = None,
) -> DataFrame:
    """(doc, n_words, n_hit, item_ids) of every document, and ``n_near`` if a ``distance`` is given.

    ``n_hit`` counts the document's words inside any repeated phrase of
    ``phrase_words`` words (or a whole shorter item), ``item_ids`` names the
    items those come from, in the order of their ids as strings. Null and empty
    texts have no words; items without words or without an id are named
    nowhere, though the latter's words still count as hit. Document ids are
    expected to differ.
    ``n_near`` counts the items whose two rarest words stand at most
    ``distance`` words apart in the document.
    """
    words = item_words(items, item_id_col, item_text_col)
    index = build_index(docs, words, id_col, text_col)
    placed = item_terms(index, words)
    matches = materialize(phrase_matches(index, placed, phrase_words), "phrase-matches")
    before = F.max("stop").over(Window.partitionBy("doc").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1))
    covered = F.greatest(F.col("stop") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    hits = matches.select("doc", "start", "stop").distinct().withColumn("covered", covered)
    hits = hits.groupBy(F.col("doc").alias("_hit")).agg(F.sum("covered").cast("long").alias("n_hit"))
    ids = words.select("item", F.col("item_id").cast("string").alias("item_id")).distinct()
    named = matches.select("doc", "item").distinct().join(_small(ids), "item")
    named = named.groupBy(F.col("doc").alias("_named")).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    found = (
        index.lengths()
        .join(hits, F.col("doc") == F.col("_hit"), "left")
        .join(named, F.col("doc") == F.col("_named"), "left")
        .select(
            "doc", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
    if distance is None:
        return found
    near = near_items(index, placed, distance).groupBy(F.col("doc").alias("_near")).agg(F.count("*").alias("n_near"))
    return found.join(near, F.col("doc") == F.col("_near"), "left").drop("_near").withColumn("n_near", F.coalesce("n_near", F.lit(0)))
