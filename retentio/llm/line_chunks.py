"""Removal of passages that repeat across documents, by short runs of lines that occur more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.sources.storage import materialise
from retentio.operators.joins import broadcast_if_small

# Lines are looked up in runs of so many words: fewer are common without being a copy.
CHUNK_WORDS = 8
# Repeated lines go where this many words of them stand together.
PASSAGE_WORDS = 50
# Lines of nothing else are blank.
BLANKS = " \t\r\u00a0\u3000"
# Scripts without blanks between words: Chinese and Japanese with about two characters a word; Thai, Lao, Burmese and Khmer with about five.
IDEOGRAPHS = r"\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
WORD = rf"(?:[{IDEOGRAPHS}]{{1,2}}|[{UNSPACED}]{{1,5}})\p{{P}}*|[^\s{IDEOGRAPHS}{UNSPACED}]+"


def _let(value, use):
    """``use(value)`` with the value computed once, also where ``use`` reads it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blanks(text, blank: str):
    return F.length(text) - F.length(F.replace(text, F.lit(blank), F.lit("")))


def _words(text):
    """Parts between blanks, and as many as the characters make up in scripts without blanks; a blank line has none."""
    # Each character of those scripts has three bytes or more.
    unspaced = lambda bare: (F.octet_length(bare) > F.length(bare) + 1) & bare.rlike(f"[{IDEOGRAPHS}{UNSPACED}]")
    count = lambda bare: F.when(bare == "", 0).when(unspaced(bare), F.regexp_count(bare, F.lit(WORD))).otherwise(_blanks(bare, " ") + 1)
    return _let(F.trim(text, F.lit(BLANKS)), count)


def line_chunks(docs: DataFrame) -> DataFrame:
    """Runs of lines that just reach ``CHUNK_WORDS`` words: ``doc_id, version, first, lines, words`` and ``chunk`` (text).

    One run begins at each line and one ends there, so those inside a passage
    cover all of it, whatever stands around it. Blank lines are passed over:
    ``first`` counts the others, from 1. ``lines`` has the number of each line
    in the text, from 1, and ``words`` its words.
    """
    lines = F.transform(F.split("text", "\n"), lambda text, i: F.struct((i + 1).alias("line"), _words(text).alias("words"), text.alias("text")))
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("version"), F.filter(lines, lambda line: line["words"] > 0).alias("lines"))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))
    # Every line has a word, so no run is longer than this.
    reach = lambda lines: F.aggregate(lines, none, lambda run, line: F.when(run["words"] >= CHUNK_WORDS, run).otherwise(F.struct((run["n"] + 1).alias("n"), (run["words"] + line["words"]).alias("words"))))

    def runs(line, i):
        begun = reach(F.slice("lines", i + 1, F.lit(CHUNK_WORDS)))
        start = F.greatest(i + 2 - CHUNK_WORDS, F.lit(1))
        ended = reach(F.reverse(F.slice("lines", start, i + 2 - start)))
        both = F.array(
            _let(begun, lambda run: F.when(run["words"] >= CHUNK_WORDS, F.struct((i + 1).alias("first"), run["n"].alias("n")))),
            # Without its last line a run that is long enough is not the one begun at its first line.
            _let(ended, lambda run: F.when(run["words"] - line["words"] >= CHUNK_WORDS, F.struct((i + 2 - run["n"]).alias("first"), run["n"].alias("n")))),
        )
        return F.when(line["words"] >= CHUNK_WORDS, F.array(F.struct((i + 1).alias("first"), F.lit(1).alias("n")))).otherwise(both)

    # The outer form adds no filter that would find the runs a second time.
    found = texts.select("doc_id", "version", "lines", F.flatten(F.transform("lines", runs)).alias("runs"))
    chunks = found.select("doc_id", "version", "lines", F.explode_outer("runs").alias("run")).where("run is not null")
    part = F.slice("lines", F.col("run.first"), F.col("run.n"))
    return chunks.select("doc_id", "version", "run.first", part["line"].alias("lines"), part["words"].alias("words"), F.array_join(part["text"], "\n").alias("chunk"))


def repeated_lines(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Line ranges ``doc_id, version, first, n`` that repeat earlier places of the corpus.

    The first place, by ``doc_id`` and line, does not count as a repeat. Blank
    lines inside a passage belong to it.
    """
    place = F.struct("doc_id", "version", "first")
    hashed = line_chunks(docs).withColumn("hash", F.xxhash64("chunk"))
    often = hashed.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    candidates = hashed.join(broadcast_if_small(materialise(often)), "hash")
    # Equal hashes only propose; the texts themselves are compared.
    origins = candidates.groupBy("hash", "chunk").agg(F.min(place).alias("origin"))
    repeats = candidates.join(origins, ["hash", "chunk"]).where(place != F.col("origin"))
    lines = repeats.select("doc_id", "version", "first", F.posexplode(F.arrays_zip("lines", "words")).alias("after", "_line"))
    lines = lines.select("doc_id", "version", (F.col("first") + F.col("after")).alias("place"), F.col("_line.lines").alias("line"), "_line.words").distinct()
    # Neighbouring repeats form a passage: a line's place, less the repeated lines up to it, stays the same.
    passages = lines.withColumn("passage", F.col("place") - F.row_number().over(Window.partitionBy("doc_id", "version").orderBy("place")))
    ranges = passages.groupBy("doc_id", "version", "passage").agg(F.sum("words").alias("words"), F.min("line").alias("first"), F.max("line").alias("last"))
    return ranges.where(F.col("words") >= passage_words).select("doc_id", "version", "first", (F.col("last") - F.col("first") + 1).alias("n"))


def remove_repeated_lines(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without the passages that an earlier document, or an earlier place of the same one, has.

    Adds ``n_lines`` and ``n_removed``; other columns stay as they are, and columns of
    these two names are replaced. A text that repeats as a whole becomes empty. Null
    texts stay null with no lines. Rows with equal id and text count as one
    document; a null id is the lowest. No rows give no rows.
    """
    removed = (
        repeated_lines(docs, passage_words).groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list(F.struct("first", "n"))).alias("_removed"))
        .select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "_removed")
    )
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    joined = docs.join(broadcast_if_small(materialise(removed)), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    gone = F.coalesce("_removed", F.array().cast("array<struct<first:int,n:int>>"))
    starts = F.concat(F.array(F.lit(1)), F.transform(gone, lambda r: r["first"] + r["n"]))
    n_lines = _blanks(F.col("text"), "\n") + 1
    stops = F.concat(F.transform(gone, lambda r: r["first"]), F.array(n_lines + 1))
    rest = _let(F.split("text", "\n"), lambda lines: F.flatten(F.zip_with(starts, stops, lambda a, b: F.slice(lines, a, b - a))))
    n_removed = F.aggregate(gone, F.lit(0), lambda total, r: total + r["n"])
    return joined.select(
        *kept, F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"), n_removed.alias("n_removed"),
    ).select(*docs.columns, *(c for c in ("n_lines", "n_removed") if c not in docs.columns))
