"""Preparing a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and calls one operator
of ``tradeweave.llm`` on all of them. ``run`` writes every stage's result to the
shared folder and reads it again, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm import contamination, language, personal_data, pieces, simhash
from tradeweave.llm.tables import read, stored

#: Documents whose best language is less probable than this are rejected.
LEAST_LANGUAGE_SCORE = 0.4


def _rewritten(found: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The rows with a new text (null stays null) and, if they have it, ``n_chars``."""
    new = F.when(F.col("row.text").isNotNull(), F.col(text))
    changed = {"text": new, "n_chars": F.length(new).cast("long")}
    return found.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns))


def keep_known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or without a recognisable language.

    The network learns from the documents' own ``lang``. Without any label nothing
    can be told apart, and every document with a letter stays.
    """
    net = language.fit(documents, "text", "lang")
    if not net.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(documents, "text", net)
    known = (F.col("found.language") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("row.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id.

    Unlike texts that share a doc_id are documents of their own. Rows without a
    doc_id all stay, as nothing names them.
    """
    groups = simhash.near_duplicates(documents, "doc_id", "text").where("doc_id IS NOT NULL")
    stays = (F.col("doc_id") == F.col("component")) & (F.col("fingerprint") == F.col("origin"))
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.count_if(stays).alias("n_stay"))
    # A doc_id that stands once says whether its row stays; others need the fingerprint too.
    listed = stored(ids.where("n > 1 OR n_stay = 0"), "listed-ids")
    repeated = stored(listed.where("n_stay > 0").select("doc_id"), "repeated-ids")
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "text")
    marked = simhash.fingerprints(rows.join(repeated, "doc_id", "left_semi"), "text", ["row", "doc_id"])
    chosen = marked.join(groups.where(stays), ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return rows.join(listed, "doc_id", "left_anti").select("row.*").unionByName(chosen.select("row.*"))


def remove_benchmark_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts; drop texts that are mostly passages."""
    found = contamination.find_passages(documents, "text", read(spark, tables_dir, "benchmark"), "item_id", "text", clean=True)
    hit = contamination.hit_words(F.col("found.spans"))
    return _rewritten(found.where(hit <= contamination.MOST_COVERED * F.col("found.n_words")), "found.cleaned", documents.columns)


def mask_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind in brackets."""
    found = personal_data.find_personal_data(documents, "text", personal_data.learn(), mask=True)
    return _rewritten(found, "found.masked", documents.columns)


def encode_pieces(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, ready for training."""
    found = pieces.encode_texts(documents, "text", pieces.model_file(), ["doc_id"])
    return found.select(F.col("row.doc_id").alias("doc_id"), F.size("found.ids").cast("long").alias("n_pieces"), F.col("found.ids").alias("piece_ids"))


STAGES = [
    ("language identification", keep_known_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    documents = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
