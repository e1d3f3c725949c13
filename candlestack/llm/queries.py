"""Ready-to-run jobs on a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm import bytebpe, classes, fertility, html, language, minhash, neighbours, packing, phrases
from candlestack.llm import resampling, vectors
from candlestack.session import configure


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is, by a class model that learns from nine of ten folds."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 10) == 0
    model = classes.fit(documents.where(~held_out))
    scores = classes.score(documents, model)
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", tokens, "base_score", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network that learns from three of four folds."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    network = language.fit(documents.where(~held_out))
    predicted = language.identify(documents.select("doc_id", "text"), network)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), words=4, percent=80)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2,048."""
    return packing.pack(packing.pieces(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html.visible_text(_table(spark, tables_dir, "pages")).select("page_id", "url", "text")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where("vec_id % 20 = 0"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bytebpe.decode(bytebpe.encode(documents, ranks).select("doc_id", "ids"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words in each language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat themselves or are unusually hard to tokenise for their language."""
    documents = _table(spark, tables_dir, "documents")
    return fertility.judge(documents, tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
