"""Personal data in texts: fixed patterns, and more spans by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers that match their patterns
are always reported.  Looser patterns propose further spans: numbers that the strict rules
lose because they touch other numbers, and secrets assigned to a name.  Labelers vote on
each proposal: patterns and checksums on its form, word lists on what stands before it,
context on the characters it touches.  No proposal has a true label.  Expectation-maximisation over the counts of
equal vote combinations estimates how reliable each labeler is and how likely each
combination is real; a logistic classifier trained on these likelihoods decides.

All work on texts is done by column expressions in one pass over them; what the
classifier is trained on has at most one row for each combination of votes.

Positions are code points, ends exclusive.  Defined cases: a null text is empty and has no
spans; repeated rows are treated alike; without proposals only the fixed patterns report; an
empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import scratch_path
from civicflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")

# A match starts where its run of characters starts or where the last match ended, which
# is where a plain search finds it too, without trying every place in a long run.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Proposals: a card or phone number standing in a longer row of numbers, and the value
# assigned to a name.
LOOSE_CARD = r"(?<![0-9-])(?:[0-9]{4}[\x20-]){3}[0-9]{4}(?![0-9-])|(?<![0-9])[0-9]{13,19}(?![0-9])"
LOOSE_PHONE = r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])"
SECRET = r"(?<=[=:]|[=:]\x20|[=:]['\x22]|[=:]\x20['\x22])[A-Za-z0-9_+/-]{8,}+"

# Words that stand before personal data of each kind.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "key", "credential")
NUMBER_NAMES = ("card", "visa", "account", "phone", "tel", "call", "mobile", "fax")

CONTEXT = 24  # characters looked at before a proposal
LABELERS = ("form", "words", "before", "after", "variety")


def _length(text: Column) -> Column:
    return F.length(text).cast("long")


def matches(text: Column, pattern: str) -> Column:
    """Array of ``start``, ``end`` and ``found`` for each match of ``pattern``, left to right."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    empty = F.from_json(F.lit("[]"), "array<struct<start:bigint,end:bigint,found:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + _length(pair["gap"])
        end = start + _length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    real = F.filter(pairs, lambda p: p["found"].isNotNull())
    return F.aggregate(real, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _small_parts(found: Column) -> Column:
    part = lambda p: F.regexp_replace(p, "^0+", "")
    return F.forall(F.split(found, r"\."), lambda p: (F.length(part(p)) <= 3) & (
        F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))


def _luhn(found: Column) -> Column:
    return F.call_function("luhn_check", _digits(found))


def _spans(text: Column, kind: str, pattern: str, mark: str, valid) -> Column:
    """Spans of one kind as ``start``, ``rank``, ``end``; texts without ``mark`` are not searched."""
    rank = F.lit(KINDS.index(kind))
    found = F.transform(F.filter(matches(text, pattern), lambda m: valid(m["found"])), lambda m: F.struct(
        m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end")))
    return F.when(text.contains(mark) if len(mark) == 1 else text.rlike(mark), found).otherwise(
        F.from_json(F.lit("[]"), "array<struct<start:bigint,rank:int,end:bigint>>"))


def fixed_spans(text: Column) -> Column:
    """All spans of the four fixed patterns, by start, then kind."""
    size = lambda found, low, high: F.length(_digits(found)).between(low, high)
    return F.array_sort(F.concat(
        _spans(text, "email", EMAIL, "@", lambda m: F.lit(True)),
        _spans(text, "ip", IP, r"[0-9]\.[0-9]", _small_parts),
        _spans(text, "card", CARD, "[0-9]{2}|[0-9][ -][0-9]", lambda m: size(m, 12, 19) & _luhn(m)),
        _spans(text, "phone", PHONE, "+", lambda m: size(m, 9, 15))))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _proposals(text: Column, kind: str, pattern: str, mark: str, form: Column, names: tuple[str, ...]) -> Column:
    def votes(m: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(m["start"] - CONTEXT + 1, F.lit(1)).cast("int"),
                                     F.least(m["start"], F.lit(CONTEXT)).cast("int")))
        after = F.substring(text, (m["end"] + 1).cast("int"), F.lit(1))
        kinds = F.size(F.array_distinct(F.split(m["found"], "")))
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
            _vote(form(m["found"]), ~form(m["found"])).alias("form"),
            _vote(before.rlike("(" + "|".join(names) + ")[^a-z]*$"), F.lit(False)).alias("words"),
            _vote(F.lit(False), before.rlike(r"[\p{L}0-9_]$")).alias("before"),
            _vote(F.lit(False), after.rlike(r"[\p{L}0-9_]")).alias("after"),
            _vote(F.lit(False), kinds <= 3).alias("variety"))

    none = F.from_json(F.lit("[]"), "array<struct<start:bigint,rank:int,end:bigint,"
                       + ",".join(f"{x}:int" for x in LABELERS) + ">>")
    return F.when(text.rlike(mark), F.transform(matches(text, pattern), votes)).otherwise(none)


def proposed_spans(text: Column, fixed: Column) -> Column:
    """Further spans that may be personal data, with their votes; none overlaps a fixed one."""
    both = F.concat(
        _proposals(text, "card", LOOSE_CARD, "[0-9]{4}", _luhn, NUMBER_NAMES),
        _proposals(text, "phone", LOOSE_PHONE, r"\+[0-9]", lambda m: m.rlike(r"[\x20().-]"), NUMBER_NAMES),
        _proposals(text, "secret", SECRET, "[=:]", lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), SECRET_NAMES))
    return F.filter(both, lambda p: ~F.exists(fixed, lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"])))


def fit_labelers(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each vote combination being real, and the classifier's weights.

    ``votes`` has a row of -1, 0 or 1 for each combination and ``counts`` how often it
    occurs.  Before any vote a proposal is as likely real as not, so that a corpus with few
    false proposals doesn't make the next one true.  Labelers start as right four times in five.
    """
    hot = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    prior = np.array([[0.2, 0.4, 0.8], [0.8, 0.6, 0.2]])  # vote given real, given not real
    prior /= prior.sum(axis=1, keepdims=True)
    rates = np.repeat(prior[:, None, :], votes.shape[1], axis=1)
    posterior = np.full(len(votes), 0.5)
    for _ in range(rounds):
        like = [np.einsum("njv,jv->n", hot, np.log(r)) for r in rates]
        posterior = 1 / (1 + np.exp(np.clip(like[1] - like[0], -50, 50)))
        weight = counts * np.stack([posterior, 1 - posterior])
        strength = 10 + 0.05 * counts.sum()
        rates = np.einsum("cn,njv->cjv", weight, hot) + strength * prior[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
    features = np.hstack([np.ones((len(votes), 1)), votes])
    weights = np.zeros(features.shape[1])
    for _ in range(30):  # Newton steps with a little shrinkage
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (counts * (posterior - p)) - 0.1 * weights
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return posterior, weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fixed`` and ``spans``: arrays of ``start``, ``rank`` (place in ``KINDS``) and ``end``."""
    spark = docs.sparkSession
    text = F.coalesce(docs[text_col], F.lit(""))
    path = scratch_path(spark, "spans")
    docs.select(docs[id_col].alias("id"), text.alias("text"), fixed_spans(text).alias("fixed")) \
        .select("id", "fixed", proposed_spans(F.col("text"), F.col("fixed")).alias("proposed")).write.parquet(path)
    spans = spark.read.parquet(path)
    combinations = spans.select(F.explode("proposed").alias("p")).groupBy(*[f"p.{x}" for x in LABELERS]).count().collect()
    score = lambda p: F.lit(-1.0)
    if combinations:
        votes = np.array([[r[x] for x in LABELERS] for r in combinations])
        _, weights = fit_labelers(votes, np.array([r["count"] for r in combinations], dtype=float))
        score = lambda p: sum((float(w) * p[x] for w, x in zip(weights[1:], LABELERS)), F.lit(float(weights[0])))
    added = F.transform(F.filter("proposed", lambda p: score(p) > 0), lambda p: F.struct(
        p["start"].alias("start"), p["rank"].alias("rank"), p["end"].alias("end")))
    return spans.select("id", "fixed", F.array_sort(F.concat("fixed", added)).alias("spans"))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in every document: counts by fixed pattern, and all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return found.select(F.col("id").alias("doc_id"), *[count(k).alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(describe_spans(F.col("fixed")), 256).alias("base_sha256"),
                        describe_spans(F.col("spans")).alias("spans"))
