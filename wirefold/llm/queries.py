"""Corpus jobs with default settings. Each job is a function ``(spark, data_dir) -> DataFrame``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of them
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Jobs that train a model
hold out one fold of the documents and flag it as ``held_out``, so accuracy can be evaluated from the job's output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefold.llm.decontamination import flag_contaminated
from wirefold.llm.language import identify_languages, train_language_filters
from wirefold.llm.near_duplicates import find_near_duplicate_groups
from wirefold.llm.neighbours import find_nearest_neighbours
from wirefold.llm.pieces import encode_texts, load_tokenizer
from wirefold.llm.quality import train_text_model, score_quality
from wirefold.llm.surrogates import derive_corpus_secret, replace_personal_data
from wirefold.llm.tables import read_corpus_table
from wirefold.llm.toxicity import learn_lexicon, score_toxicity
from wirefold.operators.joins import prepare_lookup_table

SECRET_CONF_KEY = "spark.wirefold.surrogates.secret"


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label_col`` for documents with a non-null label."""
    label_lookup = prepare_lookup_table(
        labels.select("doc_id", label_col).dropna().distinct()
    )
    return docs.select("doc_id", "text").join(label_lookup, "doc_id")


def get_surrogate_secret(docs: DataFrame) -> str:
    """Return the surrogate secret from the session config, or derive one from the corpus.

    With a derived secret, surrogates are consistent only within that corpus.
    """
    return docs.sparkSession.conf.get(SECRET_CONF_KEY, None) or derive_corpus_secret(
        docs
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[n:n + 4], ' ') AS shingle
    FROM (SELECT doc_id, w, unnest(range(1, greatest(len(w) - 3, 2))) AS n FROM words WHERE len(w) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a benchmark item on at least 11 of 13 consecutive words."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from two thirds of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(3, 1)
    scored = score_toxicity(
        docs, learn_lexicon(get_labelled_texts(docs, labels.filter(~held_out), "toxic"))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_hits"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and report whether they decode to the original text."""
    encoded = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), load_tokenizer(), verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data (PII) in each document's text with surrogate values."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_secret(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the path."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(4, 0)
    model = train_text_model(
        get_labelled_texts(docs, labels.filter(~held_out), "quality")
    )
    return score_quality(
        docs, model, host=F.col("source"), path=F.col("lang")
    ).withColumn("held_out", held_out)
