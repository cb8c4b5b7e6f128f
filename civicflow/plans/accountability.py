"""Accountability reports: votes, behaviour, contradictions, surges, flashpoints, dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import normalize_address
from civicflow.operators import accountability as A
from civicflow.operators.history import attribute_holder, build_seat_history, enrich_with_dimensions
from civicflow.plans import evictions as E
from civicflow.plans import requests as R
from civicflow.sources.tables import read_table

# District outcomes bear on these legislative subjects when flashpoints are sought.
OUTCOME_SUBJECTS = {"evictions": ("housing", "tenant protections"),
                    "requests": ("street cleaning", "homelessness")}


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def votes(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.normalize_votes(_t(spark, base_dir, "roll_calls"), _t(spark, base_dir, "supervisor_ref"))


def roll_call_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vote per file, supervisor and date from roll calls of three shapes."""
    return votes(spark, base_dir)


def roll_call_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll-call entries that could not be read, with the reason."""
    return A.unrecognized_roll_calls(_t(spark, base_dir, "roll_calls"),
                                     _t(spark, base_dir, "supervisor_ref"))


def legislative_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes, absences, absence rate and mean delay per supervisor."""
    return A.legislative_behavior(votes(spark, base_dir), _t(spark, base_dir, "legislative_files"))


def vote_file_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Introduction, vote dates and delay per legislative file."""
    return A.vote_file_delay(votes(spark, base_dir), _t(spark, base_dir, "legislative_files"))


def platform_contradictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes against the campaign position in force on the vote date."""
    return A.platform_contradictions(votes(spark, base_dir), _t(spark, base_dir, "legislative_files"),
                                     _t(spark, base_dir, "campaign_positions"))


def flashpoint_evidence_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervisor-subject pairs with at least two independent contradiction receipts."""
    return A.evidence_trail(platform_contradictions(spark, base_dir))


def voting_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vote with its supervisor's name and district on that day and the file's title, committee and subject.

    Of a file listed more than once, the row with the greatest title counts.
    """
    cast = votes(spark, base_dir).select("file_no", "supervisor_id", "vote_date", "vote")
    key = ["file_no", "supervisor_id", "vote_date"]
    seats = _t(spark, base_dir, "seat_history")
    seated = cast.select("supervisor_id", "vote_date").distinct().join(seats, "supervisor_id") \
        .where("valid_from <= vote_date AND (valid_to IS NULL OR vote_date < valid_to)") \
        .groupBy("supervisor_id", "vote_date").agg(F.max_by("district", "valid_from").alias("district"))
    names = _t(spark, base_dir, "supervisor_ref").groupBy("supervisor_id").agg(F.min("full_name").alias("full_name"))
    files = _t(spark, base_dir, "legislative_files").groupBy("file_no").agg(
        F.max(F.struct("title", "committee", "subject", "introduced_date")).alias("file"))
    return cast.join(names, "supervisor_id", "left").join(seated, ["supervisor_id", "vote_date"], "left") \
        .join(files, "file_no", "left").select(*key, "vote", "full_name", "district", "file.*")


def seat_history_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of district holders from weekly roster sightings."""
    return build_seat_history(_t(spark, base_dir, "roster_sightings"))


def eviction_supervisor_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each core eviction with the supervisor holding its district on its filing date."""
    core = E.eviction_core_facts(spark, base_dir).select("case_number", "district", "filing_date")
    return attribute_holder(core, _t(spark, base_dir, "seat_history"), "district", "filing_date")


def eviction_dimension_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core evictions with district name, population and supervisor name."""
    out = enrich_with_dimensions(eviction_supervisor_asof(spark, base_dir),
                                 _t(spark, base_dir, "district_ref"),
                                 _t(spark, base_dir, "supervisor_ref"))
    return out.select("case_number", "district", "district_name", "population", "supervisor_id",
                      "supervisor_name")


def _surges(spark, base_dir, counts):
    receipts = A.monthly_surges(counts)
    attributed = attribute_holder(receipts, _t(spark, base_dir, "seat_history"), "district", "month")
    return attributed.select(F.col("district").cast("int").alias("district"), "month", "cases",
                             "baseline", "kind", "supervisor_id")


def eviction_surge_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """District months whose evictions surge above or fall below the six-month baseline."""
    counts = A.monthly_distinct_counts(E.eviction_staging(spark, base_dir), "filing_date", "case_number")
    return _surges(spark, base_dir, counts)


def request_surge_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """District months whose service requests surge above or fall below the baseline."""
    staged = R.with_business_key(R.request_staging(spark, base_dir))
    counts = A.monthly_distinct_counts(staged, "opened_date", "business_key")
    return _surges(spark, base_dir, counts)


def district_reason_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of a district's eviction cases citing each reason."""
    s = E.eviction_staging(spark, base_dir).where(F.col("district").isNotNull())
    per_reason = s.groupBy("district", "reason").agg(F.countDistinct("case_number").alias("cases"))
    per_district = s.groupBy("district").agg(F.countDistinct("case_number").alias("_total"))
    return per_reason.join(per_district, "district").select(
        "district", "reason", "cases", (F.col("cases") / F.col("_total")).alias("share"))


def district_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evictions and service requests per district and month, with rates per 10,000 residents."""
    ev = A.monthly_distinct_counts(E.eviction_staging(spark, base_dir), "filing_date",
                                   "case_number").withColumnRenamed("cases", "evictions")
    rq = A.monthly_distinct_counts(R.with_business_key(R.request_staging(spark, base_dir)),
                                   "opened_date", "business_key").withColumnRenamed("cases", "requests")
    both = ev.join(rq, ["district", "month"], "full")
    dims = (_t(spark, base_dir, "district_ref").select(
        F.col("district").alias("_d"), "name", "population"))
    out = both.join(dims, F.col("district").cast("long") == F.col("_d")).drop("_d")
    ev_n, rq_n = F.coalesce("evictions", F.lit(0)), F.coalesce("requests", F.lit(0))
    return out.select(
        F.col("district").cast("long").alias("district"), "name", "month",
        ev_n.cast("long").alias("evictions"), rq_n.cast("long").alias("requests"),
        (ev_n * 10000 / F.col("population")).cast("double").alias("evictions_per_10k"),
        (rq_n * 10000 / F.col("population")).cast("double").alias("requests_per_10k"))


def address_activity_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised addresses with both eviction cases and service requests."""
    ev = E.eviction_staging(spark, base_dir).select(
        normalize_address("address").alias("address"), "case_number")
    ev = ev.where(F.col("address").isNotNull() & (F.col("address") != "")).groupBy("address") \
        .agg(F.countDistinct("case_number").alias("evictions"))
    rq = R.with_business_key(R.request_staging(spark, base_dir))
    rq = rq.where(F.col("address").isNotNull() & (F.col("address") != "")).groupBy("address") \
        .agg(F.countDistinct("business_key").alias("requests"))
    return ev.join(rq, "address").select("address", "evictions", "requests")


def supervisor_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per supervisor: votes, absences, contradictions, flashpoints, evictions."""
    sups = _t(spark, base_dir, "supervisor_ref").select("supervisor_id", "full_name")
    beh = legislative_behavior(spark, base_dir).select("supervisor_id", "votes", "absences")
    con = platform_contradictions(spark, base_dir).groupBy("supervisor_id").agg(
        F.count(F.lit(1)).alias("contradictions"))
    fla = flashpoint_evidence_trail(spark, base_dir).groupBy("supervisor_id").agg(
        F.count(F.lit(1)).alias("flashpoints"))
    evi = eviction_supervisor_asof(spark, base_dir).where(F.col("supervisor_id").isNotNull()) \
        .groupBy("supervisor_id").agg(F.count(F.lit(1)).alias("evictions"))
    out = reduce(lambda a, b: a.join(b, "supervisor_id", "left"), [sups, beh, con, fla, evi])
    counts = ["votes", "absences", "contradictions", "flashpoints", "evictions"]
    return out.select("supervisor_id", "full_name",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def all_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts of the three tiers as (supervisor_id, subject, tier, source_hash, event_date).

    Tier one: absences on a file of the subject.  Tier two: contradictions.
    Tier three: district spikes attributed to the seat holder, under the
    subjects the outcome bears on.
    """
    files = _t(spark, base_dir, "legislative_files").where(F.col("subject").isNotNull()) \
        .select("file_no", "subject").distinct()
    behaviour = votes(spark, base_dir).where(F.col("vote") == "absent").join(files, "file_no") \
        .select("supervisor_id", "subject", F.lit("behavior").alias("tier"), "source_hash",
                F.col("vote_date").alias("event_date"))
    contradictions = platform_contradictions(spark, base_dir).select(
        "supervisor_id", "subject", F.lit("contradiction").alias("tier"), "source_hash",
        F.col("vote_date").alias("event_date"))
    outcomes = []
    for name, frame in (("evictions", eviction_surge_receipts(spark, base_dir)),
                        ("requests", request_surge_receipts(spark, base_dir))):
        spikes = frame.where((F.col("kind") == "spike") & F.col("supervisor_id").isNotNull())
        outcomes.append(spikes.select(
            "supervisor_id", F.explode(F.array(*[F.lit(s) for s in OUTCOME_SUBJECTS[name]])).alias("subject"),
            F.lit("outcome").alias("tier"),
            F.sha2(F.concat_ws("|", F.lit(name), F.col("district").cast("string"),
                               F.col("month").cast("string")), 256).alias("source_hash"),
            F.col("month").alias("event_date")))
    return reduce(DataFrame.unionByName, [behaviour, contradictions, *outcomes])


def flashpoints(receipts: DataFrame, min_sources: int = 2, min_tiers: int = 3) -> DataFrame:
    """Pairs whose receipts come from several independent sources and from all three tiers."""
    g = receipts.groupBy("supervisor_id", "subject").agg(
        F.array_sort(F.collect_set("tier")).alias("tiers"),
        F.count(F.lit(1)).alias("receipts"),
        F.countDistinct("source_hash").alias("sources"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
    return g.where((F.col("sources") >= min_sources) & (F.size("tiers") >= min_tiers))


def flashpoint_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervisor-subject flashpoints where behaviour, contradictions and outcomes align."""
    return flashpoints(all_receipts(spark, base_dir))


# ------------------------------------------------------------------ result SQL
# DuckDB statements over the tables registered as views under their names.

_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _name_sql(expr: str) -> str:
    return (f"regexp_replace(trim(regexp_replace(lower({expr}), '{_WS}+', ' ', 'g'), ' '), "
            f"'^supervisor( |$)', '')")


def _date_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END")


VOTES_CTE = f"""
rc AS (
  SELECT source_file, row_number, ingested_at, sha256(record) AS source_hash,
         json_extract_string(record, '$.file_no') AS l_file,
         json_extract_string(record, '$.vote_date') AS l_date,
         json_extract_string(record, '$.supervisor_id') AS l_sup,
         json_extract_string(record, '$.vote') AS l_vote,
         json_extract_string(record, '$."File #"') AS w_file,
         json_extract_string(record, '$."Meeting Date"') AS w_date,
         json_extract_string(record, '$.Ayes') AS w_ayes,
         json_extract_string(record, '$.Noes') AS w_noes,
         json_extract_string(record, '$.Absent') AS w_absent,
         json_extract_string(record, '$.Excused') AS w_excused,
         json_extract_string(record, '$.file') AS t_file,
         json_extract_string(record, '$.date') AS t_date,
         json_extract_string(record, '$.member') AS t_member,
         json_extract_string(record, '$.action') AS t_action
  FROM roll_calls),
wide_lists AS (
  SELECT source_file, row_number, ingested_at, source_hash, w_file, w_date,
         unnest([{{'vote': 'aye', 'names': w_ayes}}, {{'vote': 'no', 'names': w_noes}},
                 {{'vote': 'absent', 'names': w_absent}}, {{'vote': 'excused', 'names': w_excused}}]) AS l
  FROM rc WHERE l_file IS NULL AND w_file IS NOT NULL),
entries AS (
  SELECT source_file, row_number, ingested_at, source_hash, l_file AS file_no, l_date AS date_text,
         l_sup AS given_id, CAST(NULL AS VARCHAR) AS name, l_vote AS word
  FROM rc WHERE l_file IS NOT NULL
  UNION ALL
  SELECT source_file, row_number, ingested_at, source_hash, w_file, w_date, NULL,
         unnest(string_split(l.names, '; ')), l.vote
  FROM wide_lists WHERE l.names IS NOT NULL AND trim(l.names, ' ') <> ''
  UNION ALL
  SELECT source_file, row_number, ingested_at, source_hash, t_file, t_date, NULL, t_member, t_action
  FROM rc WHERE l_file IS NULL AND w_file IS NULL AND t_file IS NOT NULL),
names AS (SELECT DISTINCT {_name_sql('full_name')} AS name_key, supervisor_id FROM supervisor_ref),
resolved AS (
  SELECT e.*, coalesce(e.given_id, n.supervisor_id) AS supervisor_id,
         CASE lower(trim(e.word, ' '))
           WHEN 'aye' THEN 'aye' WHEN 'y' THEN 'aye'
           WHEN 'no' THEN 'no' WHEN 'nay' THEN 'no' WHEN 'n' THEN 'no'
           WHEN 'absent' THEN 'absent' WHEN 'a' THEN 'absent'
           WHEN 'excused' THEN 'excused' WHEN 'e' THEN 'excused' END AS vote,
         {_date_sql("trim(e.date_text, ' ')")} AS vote_date
  FROM entries e LEFT JOIN names n ON {_name_sql('e.name')} = n.name_key),
votes AS (
  SELECT file_no, supervisor_id, vote_date,
         arg_max(vote, (ingested_at, source_file, row_number, vote)) AS vote,
         arg_max(source_hash, (ingested_at, source_file, row_number, vote)) AS source_hash
  FROM resolved
  WHERE supervisor_id IS NOT NULL AND vote IS NOT NULL AND vote_date IS NOT NULL
  GROUP BY file_no, supervisor_id, vote_date),
intro AS (SELECT file_no, min(introduced_date) AS introduced_date FROM legislative_files GROUP BY file_no),
subjects AS (SELECT DISTINCT file_no, subject FROM legislative_files WHERE subject IS NOT NULL),
positions AS (
  SELECT supervisor_id, subject, promised_on,
         CASE WHEN count(DISTINCT stance) = 1 THEN min(stance) END AS stance
  FROM (SELECT supervisor_id, lower(trim(subject, ' ')) AS subject, lower(trim(stance, ' ')) AS stance,
               promised_on FROM campaign_positions) p
  WHERE stance IN ('support', 'oppose')
  GROUP BY supervisor_id, subject, promised_on),
in_force AS (
  SELECT v.supervisor_id, s.subject, v.file_no, v.vote_date, v.vote, v.source_hash,
         arg_max(p.stance, p.promised_on) AS stance
  FROM votes v JOIN subjects s ON s.file_no = v.file_no
  JOIN positions p ON p.supervisor_id = v.supervisor_id AND p.subject = s.subject
                  AND p.promised_on <= v.vote_date
  GROUP BY ALL),
receipts AS (
  SELECT supervisor_id, subject, file_no, vote_date, vote, stance, source_hash FROM in_force
  WHERE (vote = 'no' AND stance = 'support') OR (vote = 'aye' AND stance = 'oppose')),
trail AS (
  SELECT supervisor_id, subject, count(DISTINCT source_hash) AS sources,
         list_sort(list_distinct(list(source_hash))) AS source_hashes,
         min(vote_date) AS first_date, max(vote_date) AS last_date
  FROM receipts GROUP BY supervisor_id, subject HAVING count(DISTINCT source_hash) >= 2)
"""

ROLL_CALL_NORMALIZE_SQL = f"WITH {VOTES_CTE} SELECT * FROM votes"

VOTING_RECORD_REPORT_SQL = f"""WITH {VOTES_CTE},
listed AS (SELECT *, row_number() OVER (PARTITION BY file_no ORDER BY title DESC NULLS LAST, committee DESC NULLS LAST,
                                        subject DESC NULLS LAST, introduced_date DESC NULLS LAST) AS place
           FROM legislative_files)
SELECT v.file_no, v.supervisor_id, v.vote_date, v.vote, s.full_name,
       (SELECT h.district FROM seat_history h WHERE h.supervisor_id = v.supervisor_id AND h.valid_from <= v.vote_date
          AND (h.valid_to IS NULL OR v.vote_date < h.valid_to) ORDER BY h.valid_from DESC LIMIT 1) AS district,
       f.title, f.committee, f.subject, f.introduced_date
FROM votes v LEFT JOIN supervisor_ref s ON s.supervisor_id = v.supervisor_id
LEFT JOIN listed f ON f.file_no = v.file_no AND f.place = 1"""

LEGISLATIVE_BEHAVIOR_SQL = f"""WITH {VOTES_CTE}
SELECT supervisor_id, count(*) AS votes, count(*) FILTER (WHERE vote = 'absent') AS absences,
       count(*) FILTER (WHERE vote = 'absent') / count(*) AS absence_rate,
       avg(vote_date - introduced_date) AS avg_delay_days
FROM votes LEFT JOIN intro USING (file_no) GROUP BY supervisor_id"""

VOTE_FILE_DELAY_SQL = f"""WITH {VOTES_CTE}
SELECT i.file_no, i.introduced_date, min(v.vote_date) AS first_vote_date, max(v.vote_date) AS last_vote_date,
       count(DISTINCT v.vote_date) AS vote_days,
       CAST(min(v.vote_date) - i.introduced_date AS INTEGER) AS delay_days
FROM intro i LEFT JOIN votes v USING (file_no) GROUP BY i.file_no, i.introduced_date"""

PLATFORM_CONTRADICTIONS_SQL = f"WITH {VOTES_CTE} SELECT * FROM receipts"

FLASHPOINT_EVIDENCE_TRAIL_SQL = f"WITH {VOTES_CTE} SELECT * FROM trail"

SEAT_HISTORY_BUILD_SQL = """
WITH s AS (SELECT DISTINCT district, observed_on, supervisor_id FROM roster_sightings
           WHERE supervisor_id IS NOT NULL),
o AS (SELECT *, lag(supervisor_id) OVER (PARTITION BY district ORDER BY observed_on, supervisor_id) AS prev
      FROM s),
starts AS (SELECT * FROM o WHERE prev IS NULL OR prev <> supervisor_id)
SELECT supervisor_id, district, observed_on AS valid_from,
       lead(observed_on) OVER (PARTITION BY district ORDER BY observed_on, supervisor_id) AS valid_to
FROM starts"""


def _asof_sql(facts: str, district: str, day: str, key: str) -> str:
    return f"""
  SELECT f.*, (SELECT h.supervisor_id FROM seat_history h
               WHERE h.district = f.{district} AND h.valid_from <= f.{day}
                 AND (h.valid_to IS NULL OR f.{day} < h.valid_to)
               ORDER BY h.valid_from DESC, h.supervisor_id ASC LIMIT 1) AS supervisor_id
  FROM {facts} f"""


def _surges_sql(counts: str) -> str:
    return f"""
surge_span AS (SELECT district, min(month) AS f, max(month) AS l FROM {counts} GROUP BY district),
surge_cal AS (SELECT district, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month
              FROM surge_span),
surge_filled AS (SELECT c0.district, c0.month, coalesce(c.cases, 0) AS cases
                 FROM surge_cal c0 LEFT JOIN {counts} c ON c.district = c0.district AND c.month = c0.month),
surge_based AS (SELECT *, avg(cases) OVER w AS b, count(cases) OVER w AS n FROM surge_filled
                WINDOW w AS (PARTITION BY district ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)),
surge_kinds AS (SELECT district, month, cases, CASE WHEN n = 6 THEN b END AS baseline FROM surge_based),
surge_receipts AS (
  SELECT *, CASE WHEN baseline > 0 AND cases >= 5 AND cases >= 1.5 * baseline THEN 'spike'
                 WHEN baseline > 0 AND cases <= baseline / 1.5 THEN 'shortfall' END AS kind
  FROM surge_kinds),
surge_flagged AS (SELECT * FROM surge_receipts WHERE kind IS NOT NULL)
"""


def _eviction_cte():
    from civicflow.plans.evictions import EVICTION_TYPED_CTE
    return EVICTION_TYPED_CTE


def _request_cte():
    from civicflow.plans.requests import REQUEST_STAGING_CTE
    return REQUEST_STAGING_CTE.replace("\nraw AS (", "\nreq_raw AS (").replace("FROM raw)", "FROM req_raw)") \
        .replace("\ntyped AS (", "\nreq_typed AS (").replace("FROM typed WHERE opened_blank", "FROM req_typed WHERE opened_blank") \
        .replace("\nstaging AS (", "\nreq_staging AS (").replace("FROM staging)", "FROM req_staging)")


EVICTION_SUPERVISOR_ASOF_SQL = f"""WITH {_eviction_cte()},
facts AS (SELECT case_number, district, filing_date FROM core)
{_asof_sql('facts', 'district', 'filing_date', 'case_number')}"""

EVICTION_DIMENSION_ENRICH_SQL = f"""WITH {_eviction_cte()},
facts AS (SELECT case_number, district, filing_date FROM core),
attributed AS ({_asof_sql('facts', 'district', 'filing_date', 'case_number')})
SELECT a.case_number, a.district, d.name AS district_name, d.population, a.supervisor_id,
       s.full_name AS supervisor_name
FROM attributed a LEFT JOIN district_ref d ON d.district = a.district
LEFT JOIN supervisor_ref s ON s.supervisor_id = a.supervisor_id"""

EVICTION_SURGE_RECEIPTS_SQL = f"""WITH {_eviction_cte()},
ev_counts AS (SELECT district, CAST(date_trunc('month', filing_date) AS DATE) AS month,
                     count(DISTINCT case_number) AS cases
              FROM staging WHERE district IS NOT NULL AND filing_date IS NOT NULL GROUP BY ALL),
{_surges_sql('ev_counts')}
SELECT district, month, cases, baseline, kind, supervisor_id
FROM ({_asof_sql('surge_flagged', 'district', 'month', 'month')})"""

REQUEST_SURGE_RECEIPTS_SQL = f"""WITH {_request_cte()},
rq_counts AS (SELECT district, CAST(date_trunc('month', opened_date) AS DATE) AS month,
                     count(DISTINCT business_key) AS cases
              FROM keyed WHERE district IS NOT NULL AND opened_date IS NOT NULL GROUP BY ALL),
{_surges_sql('rq_counts')}
SELECT district, month, cases, baseline, kind, supervisor_id
FROM ({_asof_sql('surge_flagged', 'district', 'month', 'month')})"""

DISTRICT_REASON_MIX_SQL = f"""WITH {_eviction_cte()},
s AS (SELECT * FROM staging WHERE district IS NOT NULL),
totals AS (SELECT district, count(DISTINCT case_number) AS total FROM s GROUP BY district)
SELECT s.district, s.reason, count(DISTINCT s.case_number) AS cases,
       count(DISTINCT s.case_number) / any_value(t.total) AS share
FROM s JOIN totals t USING (district) GROUP BY s.district, s.reason"""

DISTRICT_MONTHLY_SUMMARY_SQL = f"""WITH {_eviction_cte()}, {_request_cte()},
ev AS (SELECT district, CAST(date_trunc('month', filing_date) AS DATE) AS month,
              count(DISTINCT case_number) AS evictions
       FROM staging WHERE district IS NOT NULL AND filing_date IS NOT NULL GROUP BY ALL),
rq AS (SELECT district, CAST(date_trunc('month', opened_date) AS DATE) AS month,
              count(DISTINCT business_key) AS requests
       FROM keyed WHERE district IS NOT NULL AND opened_date IS NOT NULL GROUP BY ALL),
both_ AS (SELECT coalesce(ev.district, rq.district) AS district, coalesce(ev.month, rq.month) AS month,
                 coalesce(evictions, 0) AS evictions, coalesce(requests, 0) AS requests
          FROM ev FULL JOIN rq ON ev.district = rq.district AND ev.month = rq.month)
SELECT d.district, d.name, b.month, b.evictions, b.requests,
       b.evictions * 10000 / d.population AS evictions_per_10k,
       b.requests * 10000 / d.population AS requests_per_10k
FROM both_ b JOIN district_ref d ON d.district = b.district"""

def _crosswalk_sql():
    from civicflow.plans.requests import _address_sql
    return f"""WITH {_eviction_cte()}, {_request_cte()},
ev AS (SELECT {_address_sql('address')} AS address, count(DISTINCT case_number) AS evictions
       FROM staging GROUP BY 1),
rq AS (SELECT address, count(DISTINCT business_key) AS requests FROM keyed GROUP BY 1)
SELECT ev.address, evictions, requests FROM ev JOIN rq USING (address)
WHERE ev.address IS NOT NULL AND ev.address <> ''"""


ADDRESS_ACTIVITY_CROSSWALK_SQL = _crosswalk_sql()

SUPERVISOR_SCORECARD_SQL = f"""WITH {_eviction_cte()}, {VOTES_CTE},
facts AS (SELECT case_number, district, filing_date FROM core),
attributed AS ({_asof_sql('facts', 'district', 'filing_date', 'case_number')}),
beh AS (SELECT supervisor_id, count(*) AS votes, count(*) FILTER (WHERE vote = 'absent') AS absences
        FROM votes GROUP BY supervisor_id),
con AS (SELECT supervisor_id, count(*) AS contradictions FROM receipts GROUP BY supervisor_id),
fla AS (SELECT supervisor_id, count(*) AS flashpoints FROM trail GROUP BY supervisor_id),
evi AS (SELECT supervisor_id, count(*) AS evictions FROM attributed WHERE supervisor_id IS NOT NULL
        GROUP BY supervisor_id)
SELECT s.supervisor_id, s.full_name, coalesce(votes, 0) AS votes, coalesce(absences, 0) AS absences,
       coalesce(contradictions, 0) AS contradictions, coalesce(flashpoints, 0) AS flashpoints,
       coalesce(evictions, 0) AS evictions
FROM supervisor_ref s LEFT JOIN beh USING (supervisor_id) LEFT JOIN con USING (supervisor_id)
LEFT JOIN fla USING (supervisor_id) LEFT JOIN evi USING (supervisor_id)"""
