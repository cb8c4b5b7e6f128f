"""Accountability analytics: votes, legislative behaviour, contradictions, surges, flashpoints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.dates import month_start, parse_date
from civicflow.functions.text import normalize_person_name, trim_unicode

# Vote words as written in roll calls and the vote each one means (compared
# lower-cased and trimmed; any other word is not a vote).
VOTE_WORDS = {
    "aye": "aye", "y": "aye",
    "no": "no", "nay": "no", "n": "no",
    "absent": "absent", "a": "absent",
    "excused": "excused", "e": "excused",
}

# The three roll-call record shapes and their keys.
LONG_KEYS = ("file_no", "vote_date", "supervisor_id", "vote")
WIDE_KEYS = ("File #", "Meeting Date", "Ayes", "Noes", "Absent", "Excused")
TALLY_KEYS = ("file", "date", "member", "action")
# In the wide shape each list of names carries one vote.
WIDE_LISTS = (("Ayes", "aye"), ("Noes", "no"), ("Absent", "absent"), ("Excused", "excused"))

ROLL_CALL_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in LONG_KEYS + WIDE_KEYS + TALLY_KEYS])


def _vote_word(c):
    mapping = F.create_map(*[F.lit(x) for kv in VOTE_WORDS.items() for x in kv])
    return mapping[F.lower(trim_unicode(c))]


def roll_call_entries(roll_calls: DataFrame, supervisors: DataFrame) -> DataFrame:
    """One row per vote entry of every record, with the reason it is unusable (or NULL).

    Shapes are told apart by their file key.  Wide records expand each
    '; '-separated name list.  Names map to supervisor ids by normalised full
    name; vote words and dates are parsed strictly.
    """
    r = roll_calls.select("source_file", "row_number", "ingested_at",
                          F.sha2("record", 256).alias("source_hash"),
                          F.from_json("record", ROLL_CALL_SCHEMA).alias("r"))
    shape = (F.when(F.col("r.file_no").isNotNull(), F.lit("long"))
              .when(F.col("r.`File #`").isNotNull(), F.lit("wide"))
              .when(F.col("r.file").isNotNull(), F.lit("tally")))
    r = r.withColumn("shape", shape)
    lineage = ["source_file", "row_number", "ingested_at", "source_hash", "shape"]

    long_rows = r.where("shape = 'long'").select(
        *lineage, F.col("r.file_no").alias("file_no"), F.col("r.vote_date").alias("date_text"),
        F.col("r.supervisor_id").alias("given_id"), F.lit(None).cast("string").alias("name"),
        F.col("r.vote").alias("word"))
    lists = F.array(*[F.struct(F.lit(vote).alias("vote"), F.col(f"r.`{key}`").alias("names"))
                      for key, vote in WIDE_LISTS])
    wide_rows = (r.where("shape = 'wide'")
                 .select(*lineage, F.col("r.`File #`").alias("file_no"),
                         F.col("r.`Meeting Date`").alias("date_text"), F.explode(lists).alias("l"))
                 .where(F.col("l.names").isNotNull() & (F.trim("l.names") != ""))
                 .select(*lineage, "file_no", "date_text",
                         F.lit(None).cast("string").alias("given_id"),
                         F.explode(F.split("l.names", "; ")).alias("name"),
                         F.col("l.vote").alias("word")))
    tally_rows = r.where("shape = 'tally'").select(
        *lineage, F.col("r.file").alias("file_no"), F.col("r.date").alias("date_text"),
        F.lit(None).cast("string").alias("given_id"), F.col("r.member").alias("name"),
        F.col("r.action").alias("word"))
    unknown_shape = r.where(F.col("shape").isNull()).select(
        *lineage, *[F.lit(None).cast("string").alias(c)
                    for c in ("file_no", "date_text", "given_id", "name", "word")])
    entries = reduce(DataFrame.unionByName, [long_rows, wide_rows, tally_rows, unknown_shape])

    names = (supervisors.select(
        normalize_person_name("full_name").alias("_name_key"),
        F.col("supervisor_id").alias("_named_id")).distinct())
    entries = entries.join(names, normalize_person_name(F.col("name")) == F.col("_name_key"), "left")
    supervisor_id = F.coalesce(F.col("given_id"), F.col("_named_id"))
    vote = _vote_word(F.col("word"))
    vote_date = parse_date(trim_unicode("date_text"))
    problem = (F.when(F.col("shape").isNull(), F.lit("shape"))
                .when(supervisor_id.isNull(), F.lit("name"))
                .when(vote.isNull(), F.lit("vote_word"))
                .when(vote_date.isNull(), F.lit("date")))
    return entries.select("source_file", "row_number", "ingested_at", "source_hash", "shape",
                          "file_no", supervisor_id.alias("supervisor_id"),
                          vote_date.alias("vote_date"), vote.alias("vote"), "name", "word",
                          "date_text", problem.alias("problem"))


def normalize_votes(roll_calls: DataFrame, supervisors: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One vote per (file_no, supervisor_id, vote_date), from the latest landed record.

    ``carry`` names columns of that record's landing position to keep.
    """
    good = roll_call_entries(roll_calls, supervisors).where(F.col("problem").isNull())
    latest = F.max_by(F.struct("vote", "source_hash", *carry),
                      F.struct("ingested_at", "source_file", "row_number", "vote"))
    return (good.groupBy("file_no", "supervisor_id", "vote_date").agg(latest.alias("w"))
                .select("file_no", "supervisor_id", "vote_date", F.col("w.vote").alias("vote"),
                        F.col("w.source_hash").alias("source_hash"), *[F.col(f"w.{c}").alias(c) for c in carry]))


def unrecognized_roll_calls(roll_calls: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Entries whose shape, name, vote word or date is not recognised, with the reason."""
    return roll_call_entries(roll_calls, supervisors).where(F.col("problem").isNotNull()).select(
        "source_file", "row_number", "shape", "file_no", "name", "word", "date_text", "problem")


def file_introductions(files: DataFrame) -> DataFrame:
    """Earliest listed introduction date per file number (files listed twice count once)."""
    return files.groupBy("file_no").agg(F.min("introduced_date").alias("introduced_date"))


def legislative_behavior(votes: DataFrame, files: DataFrame) -> DataFrame:
    """Per supervisor: votes, absences, absence rate and mean delay from introduction."""
    intro = file_introductions(files)
    joined = votes.join(intro, "file_no", "left")
    delay = F.datediff("vote_date", "introduced_date")
    return joined.groupBy("supervisor_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(F.col("vote") == "absent").alias("absences"),
        F.avg(delay).cast("double").alias("avg_delay_days")).select(
        "supervisor_id", "votes", "absences",
        (F.col("absences") / F.col("votes")).cast("double").alias("absence_rate"), "avg_delay_days")


def vote_file_delay(votes: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file: introduction, first and last vote, distinct vote days, days to first vote."""
    per_file = votes.groupBy("file_no").agg(
        F.min("vote_date").alias("first_vote_date"), F.max("vote_date").alias("last_vote_date"),
        F.countDistinct("vote_date").alias("vote_days"))
    out = file_introductions(files).join(per_file, "file_no", "left")
    return out.select(
        "file_no", "introduced_date", "first_vote_date", "last_vote_date",
        F.coalesce("vote_days", F.lit(0)).cast("long").alias("vote_days"),
        F.datediff("first_vote_date", "introduced_date").alias("delay_days"))


def clean_positions(positions: DataFrame) -> DataFrame:
    """Positions with trimmed, lower-cased subject and stance; only support and oppose kept.

    Positions of one supervisor, subject and date that disagree resolve to
    a NULL stance (none in force).
    """
    p = positions.select("supervisor_id", F.lower(F.trim("subject")).alias("subject"),
                         F.lower(F.trim("stance")).alias("stance"), "promised_on")
    p = p.where(F.col("stance").isin("support", "oppose"))
    return p.groupBy("supervisor_id", "subject", "promised_on").agg(
        F.when(F.countDistinct("stance") == 1, F.min("stance")).alias("stance"))


def platform_contradictions(votes: DataFrame, files: DataFrame, positions: DataFrame) -> DataFrame:
    """Votes against the position a supervisor held on the file's subject on the vote date."""
    subjects = files.where(F.col("subject").isNotNull()).select("file_no", "subject").distinct()
    voted = votes.join(subjects, "file_no")
    pos = (clean_positions(positions).withColumnRenamed("subject", "_p_subject")
                             .withColumnRenamed("supervisor_id", "_p_sup"))
    cand = voted.join(pos, (F.col("supervisor_id") == F.col("_p_sup"))
                      & (F.col("subject") == F.col("_p_subject"))
                      & (F.col("promised_on") <= F.col("vote_date")))
    in_force = cand.groupBy("supervisor_id", "subject", "file_no", "vote_date", "vote",
                            "source_hash").agg(F.max_by("stance", "promised_on").alias("stance"))
    receipts = in_force.where(((F.col("vote") == "no") & (F.col("stance") == "support"))
                              | ((F.col("vote") == "aye") & (F.col("stance") == "oppose")))
    return receipts.select("supervisor_id", "subject", "file_no", "vote_date", "vote", "stance",
                           "source_hash")


def verify_receipts(receipts: DataFrame, archive: DataFrame, text_col: str = "record") -> DataFrame:
    """Receipts with the number of archived source texts whose SHA-256 they name; without one they stay unverified.

    The archive is reduced to one row per hash before the join, so a text archived very often meets no receipt twice.
    """
    held = archive.groupBy(F.sha2(text_col, 256).alias("source_hash")).agg(F.count(F.lit(1)).alias("copies"))
    found = receipts.select("supervisor_id", "subject", "file_no", "vote_date", "source_hash").join(held, "source_hash", "left")
    return found.select("supervisor_id", "subject", "file_no", "vote_date", "source_hash",
                        F.coalesce("copies", F.lit(0)).alias("copies"), F.col("copies").isNotNull().alias("verified"))


def evidence_trail(receipts: DataFrame, min_sources: int = 2) -> DataFrame:
    """(supervisor, subject) pairs backed by at least ``min_sources`` distinct source hashes."""
    g = receipts.groupBy("supervisor_id", "subject").agg(
        F.countDistinct("source_hash").alias("sources"),
        F.array_sort(F.collect_set("source_hash")).alias("source_hashes"),
        F.min("vote_date").alias("first_date"), F.max("vote_date").alias("last_date"))
    return g.where(F.col("sources") >= min_sources)


def monthly_surges(counts: DataFrame, lookback: int = 6, min_cases: int = 5,
                   ratio: float = 1.5) -> DataFrame:
    """Spikes and shortfalls of monthly ``cases`` against the trailing ``lookback``-month mean.

    ``counts`` has (district, month, cases).  Each district's calendar runs
    from its first to its last month with cases, empty months count 0, and a
    baseline needs all ``lookback`` prior months inside the calendar.
    """
    span = counts.groupBy("district").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    calendar = span.select("district", F.explode(F.sequence(
        "_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(counts, ["district", "month"], "left") \
        .withColumn("cases", F.coalesce("cases", F.lit(0)).cast("long"))
    w = Window.partitionBy("district").orderBy("month").rowsBetween(-lookback, -1)
    with_base = filled.withColumn("_n", F.count("cases").over(w)) \
        .withColumn("baseline", F.when(F.col("_n") == lookback, F.avg("cases").over(w)).cast("double"))
    kind = (F.when((F.col("baseline") > 0) & (F.col("cases") >= min_cases)
                   & (F.col("cases") >= ratio * F.col("baseline")), F.lit("spike"))
             .when((F.col("baseline") > 0) & (F.col("cases") <= F.col("baseline") / ratio),
                   F.lit("shortfall")))
    return with_base.withColumn("kind", kind).where(F.col("kind").isNotNull()) \
        .select("district", "month", "cases", "baseline", "kind")


def monthly_distinct_counts(df: DataFrame, date_col: str, key_col: str) -> DataFrame:
    """Distinct ``key_col`` per non-NULL district and month of ``date_col``."""
    rows = df.where(F.col("district").isNotNull() & F.col(date_col).isNotNull())
    return rows.groupBy(F.col("district").cast("int").alias("district"),
                        month_start(date_col).alias("month")).agg(
        F.countDistinct(key_col).alias("cases"))
