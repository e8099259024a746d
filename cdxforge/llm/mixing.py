"""Rates that mix a corpus to target token weights per domain, for documents of uncertain domain.

A naive Bayes classifier, trained on labelled documents, gives every document a
probability for each domain.  Rates between 0 and 1, one per document, are then
fitted by projected gradient steps so that the expected tokens of each domain meet
their targets.  A step needs only the domain totals, one small row.  Everything runs on
DataFrame functions.
"""

import logging
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdxforge.llm.storage import small_side, stored

TRAINING_ROWS = 20_000
VOCABULARY = 5_000
MIN_DOCUMENTS = 5
PRIOR_DOCUMENTS = 20
EVIDENCE = 0.65
STEPS = 12
TOLERANCE = 0.01

log = logging.getLogger(__name__)


@dataclass
class DomainModel:
    """What each telling word adds to a domain's log-odds (s0, s1, …), the domains, and the log-odds of a text without any."""

    words: DataFrame
    domains: list[str]
    without: list[float]


def _words() -> Column:
    return F.array_distinct(F.split(F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), "[.,!?;:\n\r\t]", " ")), " "))


def train_domains(labelled: DataFrame, rows: int = TRAINING_ROWS, vocabulary: int = VOCABULARY) -> DomainModel:
    """Fit on at most ``rows`` rows (doc_id, text, domain), chosen by a hash of doc_id.

    Keeps up to ``vocabulary`` words that some domain uses clearly more than the whole
    sample does.  Rows without text or domain are left out.
    """
    usable = labelled.where("doc_id is not null and text is not null and domain is not null")
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = usable.select("doc_id", "text", "domain").join(F.broadcast(chosen), "doc_id", "left_semi")
    size = {r.domain: r.n for r in sample.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    domains = sorted(size)
    seen = sample.select("domain", F.explode(_words()).alias("word")).where("word <> ''")
    counts = seen.groupBy("word").agg(F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
    # Each domain is given some documents that use words as the whole sample does, so that few uses say little.
    usual = (F.col("n") + 0.5) / (sum(size.values()) + 1) * PRIOR_DOCUMENTS
    logs = [F.log((F.col(f"n{i}") + usual) / (size[d] + PRIOR_DOCUMENTS)) for i, d in enumerate(domains)] or [F.lit(0.0)]
    # A word of one domain alone is 1 / share times as common there; the largest domain has no telling words.
    total = sum(size.values())
    small = [(x, math.log(total / size[d])) for d, x in zip(domains, logs) if 2 * size[d] <= total]
    strength = reduce(lambda a, b: F.greatest(a, b), ((x - F.log(usual / PRIOR_DOCUMENTS)) / most for x, most in small), F.lit(-1.0))
    scores = counts.where(F.col("n") >= MIN_DOCUMENTS).withColumn("strength", strength).where(F.col("strength") >= EVIDENCE)
    scores = scores.orderBy((F.col("strength") * F.sqrt("n")).desc(), "word").limit(vocabulary)
    # A missing word speaks too: its log-odds are added for all texts and taken back where it occurs.
    missing = [F.log1p(-F.exp(x)) for x in logs]
    telling = scores.select("word", *((x - m).alias(f"s{i}") for i, (x, m) in enumerate(zip(logs, missing))), *(m.alias(f"m{i}") for i, m in enumerate(missing)))
    telling = stored(telling, "domain-words")
    none = telling.agg(F.lit(0), *(F.coalesce(F.sum(f"m{i}"), F.lit(0.0)) for i in range(len(logs)))).first()[1:]
    without = [m + math.log(size[d] / sum(size.values())) for d, m in zip(domains, none)]
    return DomainModel(telling.select("word", *(f"s{i}" for i in range(len(domains)))), domains, without)


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """doc_id, text_key (a hash of the text), tokens and p0, p1, … for every row of ``docs`` (doc_id, text).

    ``tokens`` counts runs of characters between spaces, so a null or empty text has none.
    Each telling word counts once per text; a text without any is judged by that.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.length(F.regexp_replace(text, "[^ ]", "")) + F.when(F.length(text) > 0, 1).otherwise(0)
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), tokens.cast("long").alias("tokens"), _words().alias("words"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    found = rows.select("row", "doc_id", "text_key", "tokens", F.explode("words").alias("word")).join(F.broadcast(model.words), "word", "left")
    logs = [f"s{i}" for i in range(len(model.domains))]
    sums = found.groupBy("row", "doc_id", "text_key", "tokens").agg(F.count("*").alias("words"), *(F.coalesce(F.sum(s), F.lit(0.0)).alias(s) for s in logs))
    logs = [F.col(s) + base for s, base in zip(logs, model.without)]
    odds = [F.lit(1.0) / sum((F.exp(F.least(other - own, F.lit(500.0))) for other in logs), F.lit(0.0)) for own in logs]
    return sums.select("doc_id", "text_key", "tokens", *(p.alias(f"p{i}") for i, p in enumerate(odds)))


def fit_rates(posteriors: DataFrame, domains: list[str], weights: dict[str, float]) -> DataFrame:
    """Add ``rate``, the share of each document to keep, so that domain tokens stand in the ratio of ``weights``.

    What is left of the domain with the largest weight sets the targets of the others, none of which
    exceeds what is there.  The squared distance of expected tokens from these targets is minimised, so a
    document loses in proportion to how far its share in a domain is over the target's: one that
    is purer than the mixture is kept whole.  A target that is still missed by more than
    ``TOLERANCE`` after ``STEPS`` steps is logged.
    """
    share = [weights.get(d, 0.0) for d in domains]
    main = max(range(len(domains)), key=lambda i: share[i], default=0)
    ratio = [part / share[main] if share[main] else 1.0 for part in share]
    excess = [F.col(f"p{i}") - F.col(f"p{main}") * r if i != main else F.lit(0.0) for i, r in enumerate(ratio)]

    def rate(taken: list[float]) -> Column:
        left = F.lit(1.0) - sum((e * by for e, by in zip(excess, taken)), F.lit(0.0))
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), left))

    def totals(taken: list[float]) -> tuple[list[float], list[float]]:
        """Expected tokens of each domain, and how fast its distance shrinks per unit taken."""
        terms = [F.sum(F.col("tokens") * F.col("rate") * F.col(f"p{i}")) for i in range(len(domains))]
        slopes = [F.sum(F.when((F.col("rate") > 0) & (e > 0), F.col("tokens") * e * e)) for e in excess]
        row = [x or 0.0 for x in posteriors.withColumn("rate", rate(taken)).agg(F.lit(0), *terms, *slopes).first()[1:]]
        return row[: len(domains)], row[len(domains) :]

    taken, missed = [0.0] * len(domains), {}
    full, slope = totals(taken)
    now = full
    for step in range(STEPS + 1):
        target = [min(have, now[main] * r) for have, r in zip(full, ratio)] if domains else []
        missed = {d: a / b - 1 if b else a for d, a, b in zip(domains, now, target) if abs(a - b) > TOLERANCE * b}
        better = [max(0.0, t + (a - b) / c) if c else t for t, a, b, c in zip(taken, now, target, slope)]
        if not missed or better == taken or step == STEPS:
            break
        taken = better
        now, slope = totals(taken)
    if missed:
        log.warning("tokens over or under their target, by domain: %s", missed)
    return posteriors.withColumn("rate", rate(taken))


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The rate of every row of ``docs`` (doc_id, text), with its tokens and its probability per domain.

    ``labelled`` has doc_id, text and domain.  Without labelled rows every rate is 1.
    Equal texts have equal rates.
    """
    model = train_domains(labelled)
    rates = fit_rates(stored(domain_posteriors(docs, model), "posteriors"), model.domains, weights)
    return rates.withColumnsRenamed({f"p{i}": f"p_{d}" for i, d in enumerate(model.domains)})


def mixed(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs``, all columns, each text kept with the probability of its rate, drawn by its hash."""
    draw = F.pmod(F.xxhash64("text_key"), F.lit(1_000_000)) / 1_000_000
    rates = mixing_rates(docs, labelled, weights)
    dropped = stored(rates.where(draw >= F.col("rate")).select(F.col("text_key").alias("dropped")).distinct(), "dropped")
    dropped = small_side(dropped)
    return docs.join(dropped, F.xxhash64(docs["text"]) == dropped["dropped"], "left_anti")
