"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. Run all of them with :func:`run`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import contamination, language, line_chunks, packing, simhash
from retentio.sources.storage import materialise
from retentio.sources.tables import table_path

# Languages are told apart by phrases per character; texts above this are in none of those learned.
MOST_PHRASES = 0.55


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and leave out texts in no known language."""
    predicted = language.predict_languages(docs, language.fit_language_model(docs))
    readable = predicted.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("phrase_rate") <= MOST_PHRASES))
    return readable.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; leave out documents of which nothing is left."""
    rest = line_chunks.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id are one document, and documents without an id all stay.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=3)
    # A repeated id goes only when none of its rows leads a group.
    others = groups.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("leads")).where("not leads")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    hit = contamination.find_contamination(docs, items).where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of equal capacity."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("identify language", identify_language),
    ("remove repeated passages", remove_repeated_passages),
    ("keep one of near duplicates", keep_one_of_near_duplicates),
    ("remove contaminated", remove_contaminated),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
