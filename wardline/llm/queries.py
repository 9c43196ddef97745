"""Queries that run each corpus operator with its production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from wardline.llm import line_dedup, mixing, packing, simhash
from wardline.llm.embedding_dedup import cluster_embeddings
from wardline.llm.pseudonyms import pseudonymise
from wardline.llm.quality import RuleEnsemble, fit_rule_ensemble
from wardline.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from wardline.llm.tokenizer import Vocabulary
from wardline.llm.top_k import quantise_vectors, top_k
from wardline.llm.toxicity import fit_toxicity
from wardline.operators.staging import ensure_parallelism

PSEUDONYM_SECRET_CONF = "spark.wardline.pseudonymSecret"
# Insecure default for trial runs that do not configure a secret. Anyone can reverse pseudonyms generated with it.
TRIAL_SECRET = "trial runs only"
END_OF_DOCUMENT_ID = 0


def load_packing_vocabulary() -> Vocabulary:
    """Return the vocabulary used to tokenize training sequences."""
    return Vocabulary.named("word_bpe_49k.json", by_word=True)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that a chunk can be verified without its token ids."""
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality rule ensemble on the labelled documents, excluding the one-third holdout set."""
    return fit_rule_ensemble(
        _read_documents(spark, data_dir),
        LABELS.read(spark, data_dir).filter(~_is_quality_holdout()),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's character share proportional to the square root of its size."""
    return mixing.mix_sources(
        DOCUMENTS.read(spark, data_dir), mixing.temperature_weights()
    )


MIXED_SOURCES_SQL = """
WITH sizes AS (SELECT source, sum(greatest(length(text), 1)) AS size FROM documents GROUP BY source),
rates AS (SELECT source, sqrt(size) / sum(sqrt(size)) OVER () * sum(size) OVER () / size AS rate FROM sizes),
counts AS (SELECT source, rate, unnest(range((rate + 10 * sqrt(rate) + 20)::BIGINT)) AS replica FROM rates),
steps AS (
    SELECT source, replica,
           sum(exp(replica * ln(rate) - rate - lgamma(replica + 1))) OVER (PARTITION BY source ORDER BY replica) AS step
    FROM counts
)
SELECT documents.*, replica, ('0x' || md5('42:' || doc_id || ':' || replica)[:13])::BIGINT / 16 ** 13 AS shuffle_key
FROM documents JOIN steps ON documents.source IS NOT DISTINCT FROM steps.source
WHERE step <= ('0x' || md5('42:' || doc_id)[:13])::BIGINT / 16 ** 13
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, with components quantised to steps of 1/64."""
    vectors = quantise_vectors(EMBEDDINGS.read(spark, data_dir), 64)
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, 20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster, and whether it is the representative."""
    return cluster_embeddings(EMBEDDINGS.read(spark, data_dir))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its cluster, linking pairs within Hamming distance 4."""
    clusters = simhash.cluster_by_simhash(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return the position of each chunk."""
    chunks = packing.chunk_documents(
        _read_documents(spark, data_dir), load_packing_vocabulary(), END_OF_DOCUMENT_ID
    )
    return packing.pack_chunks(with_checksums(chunks).drop("token_ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether its label was held out of training."""
    scored = fit_quality_model(spark, data_dir).score(_read_documents(spark, data_dir))
    return scored.select("doc_id", _is_quality_holdout(), "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return line_dedup.drop_repeated_lines(_read_documents(spark, data_dir))


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, number, line, trim(line, E' \t\r\f' || chr(11)) AS content
    FROM documents, unnest(string_split(text, E'\n')) WITH ORDINALITY AS split(line, number)
), repeats AS (
    SELECT DISTINCT a.doc_id, a.number, true AS is_repeat
    FROM lines a JOIN lines b ON length(b.content) BETWEEN length(a.content) - 1 AND length(a.content) + 1
    WHERE a.content <> '' AND (b.doc_id, b.number) < (a.doc_id, a.number) AND CASE
        WHEN least(length(a.content), length(b.content)) < 20 THEN a.content = b.content
        WHEN a.content[:10] = b.content[:10] OR a.content[-10:] = b.content[-10:]
        THEN len(list_filter(range(1, length(a.content) + 2), lambda i: a.content[:i - 1] = b.content[:i - 1] AND (
            a.content[i + 1:] IN (b.content[i:], b.content[i + 1:]) OR a.content[i:] = b.content[i + 1:]
        ))) > 0 END
)
SELECT doc_id,
       coalesce(string_agg(line, E'\n' ORDER BY number) FILTER (is_repeat IS NULL), left(min(line), 0)) AS text,
       (count(*) FILTER (is_repeat IS NULL AND content <> ''))::INT AS lines_kept,
       count(is_repeat)::INT AS lines_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id, number)
GROUP BY doc_id
"""


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, keyed by the secret in ``spark.wardline.pseudonymSecret``."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return pseudonymise(docs, spark.conf.get(PSEUDONYM_SECRET_CONF, TRIAL_SECRET))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out of training."""
    docs = _read_documents(spark, data_dir)
    is_holdout = _is_holdout(folds=5, fold=0)
    model = fit_toxicity(docs, LABELS.read(spark, data_dir).filter(~is_holdout))
    return model.score(docs).select("doc_id", is_holdout, "score", "predicted")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(DOCUMENTS.read(spark, data_dir).select("doc_id", "text"))


def _is_holdout(folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def _is_quality_holdout() -> Column:
    return _is_holdout(folds=3, fold=1)
