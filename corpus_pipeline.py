"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what its predecessor kept; run() writes
every stage's result as Parquet and reads it back for the next one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm import language, minhash, packing, passages
from candlestack.llm.queries import tokenizer_file
from candlestack.llm.storage import stored
from candlestack.session import configure


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language.

    These are texts without a letter, and those that the network trained on the labelled documents
    is far less sure of than of nearly all that it puts right. Without labels, only the former go.
    """
    configure(spark)
    network = language.fit(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = language.identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), network).drop("text")
    rows = stored(rows, "languages")
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= language.least_usual_score(rows, "row.lang"))
    return rows.where(known).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, and all without an id."""
    configure(spark)
    dropped = minhash.near_duplicates(docs.where("doc_id is not null")).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    configure(spark)
    return passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    configure(spark)
    return packing.pack(packing.pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
