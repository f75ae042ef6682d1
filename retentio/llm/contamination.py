"""Passages of benchmark items in training texts, found over a positional inverted index.

The index holds a posting (text, position, term) for every training word that
occurs in a benchmark item. A phrase is looked up from its rarest terms: their
postings, moved back by the terms' places in the phrase, must agree on where it
starts, and then all its other terms must be in place.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.sources.storage import materialise
from retentio.operators.joins import broadcast_if_small

WINDOW_WORDS = 10
# Terms looked up first in each phrase.
RAREST = 2
# Words of benchmark items searched at a time: what is broadcast has at most as many rows.
BLOCK_WORDS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The term of the postings before a text's first word and after its last.
END_OF_TEXT = 0


def words_of(text) -> "F.Column":
    """Runs of a-z, 0-9 and characters beyond ASCII, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, SEPARATORS), lambda w: w != "")


def phrases_of(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``window_words`` words of each item, or the whole of a shorter one: ``item_id, words``."""
    n = F.size("all")
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), n - window_words + 1)))
    words = items.select("item_id", words_of(F.col("text")).alias("all")).where(n > 0)
    return words.select("item_id", "all", first.alias("at")).select("item_id", F.slice("all", F.col("at"), F.lit(window_words)).alias("words"))


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the postings ``doc_id, pos, term`` of all words in ``terms`` (``word, term``), and one on each side of a text's words."""
    # Between two added blanks a text splits into an empty word, its words from position 1 on, and an empty word.
    framed = F.concat(F.lit(" "), F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(" "))
    words = docs.select("doc_id", F.posexplode(F.split(framed, SEPARATORS)).alias("pos", "word"))
    return materialise(words.join(F.broadcast(terms), "word").select("doc_id", "pos", "term"))


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Where phrases occur: ``doc_id, phrase, start, length``.

    ``phrases`` has a row ``phrase, length, place, term`` per word. With
    ``slack`` 0 a phrase occurs word for word. With more, it also counts where
    each word is up to ``slack`` places off its own, measured from the rarest.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    by_rarity = Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "place")
    ranked = materialise(phrases.join(frequency, "term", "left").withColumn("rank", F.row_number().over(by_rarity)))
    looked_up = RAREST if slack == 0 else 1
    anchors = ranked.where(F.col("rank") <= looked_up).drop("n")
    # One bit per term looked up: a row that repeats a text sets the same bits again.
    seen = F.bit_or(F.expr("shiftleft(1, rank - 1)"))
    starts = (
        index.join(F.broadcast(anchors), "term").where(F.col("pos") >= F.col("place") - slack)
        .groupBy("doc_id", "phrase", "length", (F.col("pos") - F.col("place")).alias("start")).agg(seen.alias("seen"))
        .where(F.col("seen") == F.expr(f"shiftleft(1, least(length, {looked_up})) - 1")).drop("seen")
    )
    starts = materialise(starts)
    wanted = starts.join(F.broadcast(ranked.select("phrase", "place", "term")), "phrase")
    wanted = wanted.withColumn("pos", F.explode(F.sequence(F.col("start") + F.col("place") - slack, F.col("start") + F.col("place") + slack)))
    postings = index.join(broadcast_if_small(starts.select("doc_id").distinct()), "doc_id", "left_semi")
    placed = wanted.join(postings, ["doc_id", "pos", "term"]).groupBy("doc_id", "phrase", "length", "start")
    return placed.agg(F.count_distinct("place").alias("n")).where(F.col("n") == F.col("length")).drop("n")


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each text repeats benchmark items, by runs of ``window_words`` words.

    ``docs`` has ``doc_id, text``; ``items`` has ``item_id, text``; other columns
    are ignored. Returns ``doc_id, n_words, n_hit`` (words inside any shared run)
    and ``item_ids`` (sorted as strings) with one row per id. Null texts have no
    words and null ids of items are left out. Rows that repeat an id count as one
    text each for ``n_words``' greatest value and share their hits. Null ids of texts
    form one group that matches nothing. Without items nothing is hit.

    A large benchmark is searched in blocks of phrases, so what is sent to every
    executor stays bounded.
    """
    phrases = materialise(phrases_of(items.where("item_id is not null"), window_words).groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")).withColumn("phrase", F.xxhash64("words")))
    size = phrases.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = 1 + size // BLOCK_WORDS
    found, ends = [], None
    for block in range(blocks):
        part = phrases.where(F.pmod("phrase", F.lit(blocks)) == block)
        placed = part.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
        terms = placed.select("word").distinct().select("word", F.xxhash64("word").alias("term"))
        end = docs.sparkSession.createDataFrame([("", END_OF_TEXT)], "word string, term bigint")
        index = index_terms(docs, terms.union(end))
        ends = index.where(F.col("term") == END_OF_TEXT) if ends is None else ends
        hits = find_phrases(index, placed.withColumn("term", F.xxhash64("word")).drop("word"))
        found.append(hits.join(F.broadcast(part.select("phrase", "items")), "phrase"))
    hits = materialise(reduce(DataFrame.unionByName, found))
    # A text's runs in order: each adds the words behind the furthest one before it.
    earlier = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("start") + F.col("length")
    reached = F.coalesce(F.max("stop").over(earlier), F.lit(0))
    covered = hits.select("doc_id", "start", "length", stop.alias("stop")).distinct().withColumn("new", F.greatest(F.lit(0), F.col("stop") - F.greatest("start", reached)))
    n_hit = covered.groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    shared = hits.select("doc_id", F.explode("items").alias("item")).groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    n_words = ends.groupBy("doc_id").agg((F.max("pos") - 1).cast("bigint").alias("n_words"))
    return n_words.join(n_hit, "doc_id", "left").join(shared, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )
