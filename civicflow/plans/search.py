"""Search and duplicate jobs over the request corpus and the search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.encoders import hashing_encoder
from civicflow.functions.text import normalize_text, tokens
from civicflow.operators import dedup as D
from civicflow.operators import ivf as I
from civicflow.operators import search as S
from civicflow.operators.loads import absent_from, assign_dense_ids, current_max, one_row_per_key
from civicflow.plans import requests as R
from civicflow.plans.schemas import SEARCH_DOCS
from civicflow.plans.evictions import empty
from civicflow.session import scratch_path
from civicflow.sources.tables import read_table

CANDIDATES = 200
HYBRID_K = 50


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "request_vectors")


def search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_requests")


def request_text_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positional postings: per term and text, its count and positions."""
    return S.postings(corpus(spark, base_dir))


def request_text_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts holding every term of each search request."""
    return S.text_match(corpus(spark, base_dir), search_requests(spark, base_dir))


def cover_density_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best 200 text matches per search request by cover density."""
    return S.cover_density_topk(corpus(spark, base_dir), search_requests(spark, base_dir), CANDIDATES)


def bm25_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best 200 text matches per search request by BM25."""
    return S.bm25_topk(corpus(spark, base_dir), search_requests(spark, base_dir), CANDIDATES)


def cosine_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 200 nearest texts per search request by cosine similarity."""
    return S.cosine_topk(spark, corpus(spark, base_dir), search_requests(spark, base_dir), CANDIDATES)


def score_fusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text and vector hit lists merged per request into one weighted score."""
    docs, queries = corpus(spark, base_dir), search_requests(spark, base_dir)
    return S.fuse(S.cover_density_topk(docs, queries, CANDIDATES),
                  S.cosine_topk(spark, docs, queries, CANDIDATES))


def hybrid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 200 text and top 200 vector hits fused; best 50 per request with all scores."""
    return S.hybrid_search(spark, corpus(spark, base_dir), search_requests(spark, base_dir),
                           CANDIDATES, HYBRID_K)


def ivf_centroid_training(spark: SparkSession, base_dir: str, n_lists: int = I.N_LISTS) -> DataFrame:
    """Centroids of the corpus vectors that split them into inverted lists."""
    centers, members = I.train_centroids(spark, corpus(spark, base_dir), n_lists)
    return I.centroid_table(spark, centers, members)


def ivf_stored_lists_search(spark: SparkSession, base_dir: str, path: str | None = None,
                            probes: int | None = None) -> DataFrame:
    """Approximate 200 nearest texts per request, answered from a stored index.

    The index is built under ``path`` (or a fresh folder in the checkpoint area); later batches
    of requests reuse it through ``operators.ivf.search_index``.
    """
    path = path or scratch_path(spark, "vector-index")
    requests = search_requests(spark, base_dir)
    I.write_index(spark, corpus(spark, base_dir), path, requests, CANDIDATES)
    return I.search_index(spark, path, requests, CANDIDATES, probes)


def ivf_topk(spark: SparkSession, base_dir: str, probes: int | None = None) -> DataFrame:
    """Approximate 200 nearest texts per request, from an index built for this batch alone."""
    return ivf_stored_lists_search(spark, base_dir, probes=probes)


def text_index_search(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Best 200 matches per request by cover density and by BM25, answered from a stored index.

    The index is written under ``path`` (or a fresh folder in the checkpoint area); later batches
    of requests reuse it through ``operators.search.index_rankings``.
    """
    path = path or scratch_path(spark, "text-index")
    S.write_text_index(corpus(spark, base_dir), path)
    return S.index_rankings(spark, path, search_requests(spark, base_dir), CANDIDATES)


def request_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus rows with identical normalised text, pointed at the earliest such row."""
    return D.exact_duplicates(D.corpus_keys(corpus(spark, base_dir)))


def request_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-identical vectors at one address within three days, among exact-tier survivors."""
    keys = D.corpus_keys(corpus(spark, base_dir))
    exact = D.exact_duplicates(keys).where(F.col("duplicate_of").isNotNull()).select("emb_id")
    return D.near_duplicates(keys.join(exact, "emb_id", "left_anti"))


def request_id_glitch_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request ids one character apart sharing an address and opening date."""
    return D.glitch_id_pairs(R.request_staging(spark, base_dir))


def dedup_tier_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows entering dedup, duplicates per tier, survivors and their shares."""
    return D.tier_metrics(corpus(spark, base_dir))


def request_dedup_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corpus row flagged with its duplicate tier and survivor."""
    return D.dedup_tiers(corpus(spark, base_dir))


def duplicate_group_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows linked by any chain of duplicate marks, grouped under a stable group id."""
    return D.duplicate_groups(spark, D.dedup_tiers(corpus(spark, base_dir)))


def embed_new_texts(spark: SparkSession, staging: DataFrame, target: DataFrame,
                    encoder=None, dim: int = 768) -> DataFrame:
    """Search rows for staged requests whose canonical-text hash the target lacks.

    One row per new content hash (its lowest-fingerprint staging row), dense
    ids after the target's maximum, embeddings from ``encoder``.
    """
    encoder = encoder or hashing_encoder(dim)
    texts = staging.select(
        "row_hash", F.col("service_request_id").alias("case_id"), R.canonical_text(staging).alias("text"),
        F.to_json(F.struct("district", F.col("opened_date").cast("string").alias("opened_date"),
                           "category"), {"ignoreNullFields": "false"}).alias("meta"))
    texts = texts.withColumn("content_hash", F.sha2(normalize_text("text"), 256))
    reps = one_row_per_key(texts, "content_hash", order=["row_hash"]).drop("row_hash")
    new = absent_from(reps, target, "content_hash")
    with_ids = assign_dense_ids(spark, new, "content_hash", "emb_id",
                                start_after=current_max(target, "emb_id"))
    return with_ids.withColumn("embedding", encoder(tokens(F.col("text")))).select(*SEARCH_DOCS.fieldNames())


def request_embedding_load(spark: SparkSession, base_dir: str, encoder=None, dim: int = 768) -> DataFrame:
    """Embeddings of staged requests' canonical texts, for hashes new to an empty search table."""
    return embed_new_texts(spark, R.request_staging(spark, base_dir), empty(spark, SEARCH_DOCS),
                           encoder, dim)


# ------------------------------------------------------------------ result SQL
# DuckDB statements over the tables registered as views under their names.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TOKENS = "list_transform(regexp_extract_all({0}, '[\\pL\\pN]+'), lambda t: lower(t))"

TEXT_CTE = f"""
doc_tokens AS (SELECT emb_id, {_TOKENS.format('text')} AS toks FROM request_vectors),
occ AS (SELECT emb_id, len(toks) AS dl, unnest(toks) AS term, unnest(range(1, len(toks) + 1)) AS pos
        FROM doc_tokens),
qterms AS (SELECT DISTINCT query_id, unnest({_TOKENS.format('text')}) AS term
           FROM search_requests WHERE text IS NOT NULL),
nterms AS (SELECT query_id, count(*) AS n FROM qterms GROUP BY query_id),
hits AS (SELECT q.query_id, o.emb_id, o.term, count(*) AS tf, any_value(o.dl) AS dl
         FROM occ o JOIN qterms q USING (term) GROUP BY ALL),
matches AS (SELECT h.query_id, h.emb_id FROM hits h JOIN nterms USING (query_id)
            GROUP BY h.query_id, h.emb_id HAVING count(*) = any_value(nterms.n))
"""

REQUEST_TEXT_POSTINGS_SQL = f"""WITH {TEXT_CTE}
SELECT term, emb_id, CAST(count(*) AS INTEGER) AS tf, list_sort(list(CAST(pos AS INTEGER))) AS positions
FROM occ GROUP BY term, emb_id"""

REQUEST_TEXT_MATCH_SQL = f"WITH {TEXT_CTE} SELECT query_id, emb_id FROM matches"

BM25_TOPK_SQL = f"""WITH {TEXT_CTE},
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM doc_tokens),
dfs AS (SELECT term, count(DISTINCT emb_id) AS df FROM occ WHERE term IN (SELECT term FROM qterms) GROUP BY term),
scored AS (
  SELECT h.query_id, h.emb_id,
         round(sum(ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5)) * h.tf * 2.2
                   / (h.tf + 1.2 * (0.25 + 0.75 * h.dl / stats.avgdl))), 6) AS score
  FROM hits h JOIN matches m USING (query_id, emb_id) JOIN dfs USING (term), stats
  GROUP BY h.query_id, h.emb_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, emb_id) AS rank FROM scored)
SELECT query_id, emb_id, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 200"""

COSINE_TOPK_SQL = """
WITH d AS (SELECT emb_id, CAST(embedding AS DOUBLE[]) AS v FROM request_vectors
           WHERE embedding IS NOT NULL AND list_sum(list_transform(embedding, lambda x: x * x)) > 0),
q AS (SELECT query_id, CAST(embedding AS DOUBLE[]) AS v FROM search_requests
      WHERE embedding IS NOT NULL AND list_sum(list_transform(embedding, lambda x: x * x)) > 0),
scored AS (SELECT q.query_id, d.emb_id,
                  round(list_dot_product(q.v, d.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(d.v, d.v))), 6) AS cos
           FROM q, d),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cos DESC, emb_id) AS rank FROM scored)
SELECT query_id, emb_id, cos, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 200"""

DEDUP_CTE = f"""
keys AS (
  SELECT emb_id, case_id, embedding,
         CASE WHEN regexp_full_match(json_extract_string(meta, '$.opened_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(json_extract_string(meta, '$.opened_date'), '%Y-%m-%d') AS DATE) END AS opened_date,
         {{address}} AS address,
         sha256(trim(regexp_replace(lower(text), '{_WS}+', ' ', 'g'), ' ')) AS content_hash
  FROM request_vectors),
firsts AS (SELECT content_hash, arg_min(emb_id, (opened_date IS NULL, opened_date, emb_id)) AS first_id
           FROM keys GROUP BY content_hash),
exact AS (SELECT k.emb_id, k.content_hash, CASE WHEN k.emb_id <> f.first_id THEN f.first_id END AS duplicate_of
          FROM keys k JOIN firsts f USING (content_hash)),
survivors AS (SELECT k.* FROM keys k JOIN exact e USING (emb_id) WHERE e.duplicate_of IS NULL),
usable AS (SELECT emb_id, address, opened_date, CAST(embedding AS DOUBLE[]) AS v,
                  sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS n
           FROM survivors
           WHERE address IS NOT NULL AND opened_date IS NOT NULL AND embedding IS NOT NULL),
near_pairs AS (
  SELECT b.emb_id, a.emb_id AS a_id, a.opened_date AS a_date, list_dot_product(a.v, b.v) / (a.n * b.n) AS cosine
  FROM usable a JOIN usable b ON a.address = b.address
   AND b.opened_date - a.opened_date BETWEEN 0 AND 3
   AND (a.opened_date < b.opened_date OR (a.opened_date = b.opened_date AND a.emb_id < b.emb_id))
  WHERE a.n > 0 AND b.n > 0 AND list_dot_product(a.v, b.v) / (a.n * b.n) > 0.98),
near AS (SELECT emb_id, arg_min(a_id, (a_date, a_id)) AS duplicate_of, arg_min(cosine, (a_date, a_id)) AS cosine
         FROM near_pairs GROUP BY emb_id),
rest AS (SELECT s.* FROM survivors s WHERE s.emb_id NOT IN (SELECT emb_id FROM near)),
fuzzy AS (
  SELECT b.emb_id, min(a.emb_id) AS duplicate_of
  FROM rest a JOIN rest b ON a.address = b.address AND a.opened_date = b.opened_date
   AND a.case_id <> b.case_id AND levenshtein(a.case_id, b.case_id) = 1 AND a.emb_id < b.emb_id
  GROUP BY b.emb_id)
"""


def _dedup_cte():
    from civicflow.plans.requests import _address_sql
    return DEDUP_CTE.replace("{address}", _address_sql("json_extract_string(meta, '$.address')"))


REQUEST_EXACT_DUPLICATES_SQL = f"WITH {_dedup_cte()} SELECT emb_id, content_hash, duplicate_of FROM exact"

REQUEST_NEAR_DUPLICATES_SQL = f"WITH {_dedup_cte()} SELECT emb_id, duplicate_of, cosine FROM near"

DEDUP_TIER_METRICS_SQL = f"""WITH {_dedup_cte()},
c AS (SELECT (SELECT count(*) FROM request_vectors) AS input,
             (SELECT count(*) FROM exact WHERE duplicate_of IS NOT NULL) AS ex,
             (SELECT count(*) FROM near) AS nr)
SELECT 'input' AS tier, input AS rows, 1.0 AS share FROM c
UNION ALL SELECT 'exact', ex, ex / input FROM c
UNION ALL SELECT 'near', nr, nr / input FROM c
UNION ALL SELECT 'survivors', input - ex - nr, (input - ex - nr) / input FROM c"""

REQUEST_DEDUP_RUN_SQL = f"""WITH {_dedup_cte()},
marks AS (SELECT emb_id, 'exact' AS tier, duplicate_of FROM exact WHERE duplicate_of IS NOT NULL
          UNION ALL SELECT emb_id, 'near', duplicate_of FROM near
          UNION ALL SELECT emb_id, 'fuzzy', duplicate_of FROM fuzzy)
SELECT k.emb_id, m.tier, m.duplicate_of FROM keys k LEFT JOIN marks m USING (emb_id)"""


def _glitch_sql():
    from civicflow.plans.requests import REQUEST_STAGING_CTE
    return f"""WITH {REQUEST_STAGING_CTE},
ids AS (SELECT DISTINCT service_request_id AS id, address, opened_date FROM staging
        WHERE service_request_id IS NOT NULL AND address IS NOT NULL AND opened_date IS NOT NULL)
SELECT DISTINCT a.id AS id_a, b.id AS id_b
FROM ids a JOIN ids b ON a.address = b.address AND a.opened_date = b.opened_date AND a.id < b.id
WHERE levenshtein(a.id, b.id) = 1"""


REQUEST_ID_GLITCH_PAIRS_SQL = _glitch_sql()


def load_embeddings(spark: SparkSession, staging: DataFrame, table_path: str, encoder=None,
                    dim: int = 768) -> int:
    """Append embeddings of staged requests whose text hash the search table lacks; returns how many.

    New rows are materialised once (checkpoint) before they are counted and
    appended, so the count and the table agree and content_hash stays unique.
    """
    from civicflow.session import checkpoint_root
    from civicflow.sources.tables import append, read_or_empty
    checkpoint_root(spark)
    target = read_or_empty(spark, table_path, SEARCH_DOCS)
    new = embed_new_texts(spark, staging, target, encoder, dim).checkpoint(eager=True)
    created = new.count()
    append(new, table_path)
    return created
