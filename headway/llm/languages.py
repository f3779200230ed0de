"""Language identification that weighs several kinds of evidence.

For every document, Bayes' rule combines how likely its letters are in each
language with what the page declares in its markup, the suffix of its address,
and what else its host publishes. How far each of these can be trusted is
learned from the corpus itself by grouped counts. A host with few documents
leans on its domain, and a domain with few on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.shingles import SLICE_BYTES, mix, text_buffers
from headway.llm.steps import settle

# Hashed letter triples that a model tells apart.
TRIPLES = 1 << 13
# Letters whose evidence counts in full. Neighbouring triples depend on each
# other, so longer texts are not proportionally surer.
EVIDENCE_LETTERS = 60
# Documents that the corpus at large, or the domain, counts for in a host's prior.
PRIOR_WEIGHT = 10.0
# A text is in none of the languages if it falls short of its best one by more
# than this many times what one labelled text in a hundred does.
SHORTFALL_FACTOR = 4.0

_CODES = np.arange(256)
# Letters and bytes of other scripts keep their value, A-Z in lower case; all
# other bytes are gaps.
_LETTERS = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES)
_LETTERS = np.where(((_LETTERS >= 97) & (_LETTERS <= 122)) | (_CODES >= 128), _LETTERS, 0).astype(np.int64)
_TRIPLE_OF = (mix(np.arange(1 << 16, dtype=np.uint64)) >> np.uint64(20)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of letter triples, one row for each language, and how far
    a text of each may fall short of the usual likelihood."""

    languages: tuple[str, ...]
    weights: np.ndarray
    allowed: np.ndarray


def _usual(weights: np.ndarray) -> np.ndarray:
    """Mean log-likelihood of a letter in each language."""
    return (np.exp(weights) * weights).sum(axis=1)


def _shortfall(usual: np.ndarray, likelihood: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How far the mean log-likelihood of texts is below the usual one of a
    language. Short texts vary more, so they count less."""
    return (usual - likelihood) * np.sqrt(np.minimum(letters, EVIDENCE_LETTERS))


def _triples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the column: the triple at each byte (-1 where there is no
    letter in the middle), and the bounds of the texts in the slice."""
    body, ends = text_buffers(texts)
    row = 0
    while row < len(ends) - 1:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1)
        bounds = ends[row : last + 1] - ends[row]
        letters = _LETTERS[body[ends[row] : ends[last]]]
        before, after = np.roll(letters, 1), np.roll(letters, -1)
        firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
        before[firsts] = 0
        after[bounds[1:][bounds[:-1] < bounds[1:]] - 1] = 0
        found = (_TRIPLE_OF[before << 8 | letters] + _TRIPLE_OF[after] * 31) % TRIPLES
        yield np.where(letters > 0, found, -1), bounds
        row = last


def learn_languages(
    labelled: DataFrame, text_col: str = "text", language_col: str = "lang", documents: int = 20_000
) -> LanguageModel:
    """A model of the languages that ``labelled`` names, from about
    ``documents`` rows of each, chosen by the hash of their text (all, if it has
    fewer). Rows without a text or language teach nothing."""
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull()).select(
        F.col(language_col).cast("string").alias("language"), F.col(text_col).alias("text")
    )
    total = F.lit(1)
    for name, count in usable.groupBy("language").count().collect():
        if count > documents:
            total = F.when(F.col("language") == name, count).otherwise(total)
    chosen = usable.where(F.pmod(F.xxhash64("text"), total) < documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names, row = batch.column(0).to_pylist(), 0
            for triples, bounds in _triples(batch.column(1)):
                for low, high in zip(bounds[:-1], bounds[1:]):
                    own = triples[low:high]
                    held = counts.setdefault(names[row], np.zeros(TRIPLES, dtype=np.int64))
                    held += np.bincount(own[own >= 0], minlength=TRIPLES)
                    row += 1
        for name, held in counts.items():
            used = np.flatnonzero(held)
            yield pa.record_batch(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(held[used])],
                names=["language", "triple", "uses"],
            )

    rows = (
        chosen.mapInArrow(run, "language string, triple long, uses long")
        .groupBy("language", "triple")
        .agg(F.sum("uses").alias("uses"))
        .collect()
    )
    languages = tuple(sorted({row["language"] for row in rows}))
    counts = np.full((len(languages), TRIPLES), 0.5)
    for row in rows:
        counts[languages.index(row["language"]), row["triple"]] += row["uses"]
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(languages, weights, _allowed_shortfalls(chosen, languages, counts, weights))


def _allowed_shortfalls(
    labelled: DataFrame, languages: tuple[str, ...], counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Per language, from its labelled texts. Each is judged by the others, as a
    new text would be."""
    places = {name: k for k, name in enumerate(languages)}
    totals, usual = counts.sum(axis=1), _usual(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, row, found = batch.column(0).to_pylist(), 0, []
            for triples, bounds in _triples(batch.column(1)):
                for low, high in zip(bounds[:-1], bounds[1:]):
                    own = triples[low:high]
                    own = own[own >= 0]
                    if len(own):
                        place = places[names[row]]
                        others = counts[place] - np.bincount(own, minlength=TRIPLES)
                        likelihood = np.log(others[own]).mean() - np.log(totals[place] - len(own))
                        found.append((place, float(_shortfall(usual[place], likelihood, len(own)))))
                    row += 1
            yield pa.record_batch(
                [pa.array([one[0] for one in found], pa.int32()), pa.array([one[1] for one in found], pa.float64())],
                names=["place", "shortfall"],
            )

    rows = (
        labelled.mapInArrow(run, "place int, shortfall double")
        .groupBy("place")
        .agg(F.percentile_approx("shortfall", 0.99, 1000).alias("most"))
        .collect()
    )
    allowed = np.zeros(len(languages))
    for row in rows:
        # Letters drawn at random from the language vary by more than one.
        allowed[row["place"]] = SHORTFALL_FACTOR * max(row["most"], 2.0)
    return allowed


def _text_evidence(model: LanguageModel):
    """A column function: log-likelihood of a text in each language (``scores``)
    and whether it can be in it at all (``fits``), both NULL for texts without
    letters."""
    weights = np.concatenate((model.weights, np.zeros((len(model.languages), 1))), axis=1)
    usual = _usual(model.weights)

    @F.arrow_udf("struct<scores: array<double>, fits: array<boolean>>")
    def evidence(texts: pa.Array) -> pa.Array:
        found, fitting = [], []
        for triples, bounds in _triples(texts):
            counts = np.concatenate(([0], np.cumsum(triples >= 0)))
            letters = counts[bounds[1:]] - counts[bounds[:-1]]
            sums = np.zeros((len(weights), len(letters)))
            for one, row in zip(sums, weights):
                running = np.concatenate(([0.0], np.cumsum(row[triples])))
                one[:] = running[bounds[1:]] - running[bounds[:-1]]
            means = (sums / np.maximum(letters, 1)).T
            scaled = means * np.minimum(letters, EVIDENCE_LETTERS)[:, None]
            fits = _shortfall(usual, means, letters[:, None]) <= model.allowed
            found += [list(one) if count else None for one, count in zip(scaled, letters)]
            fitting += [one if count else None for one, count in zip(fits.tolist(), letters)]
        columns = [pa.array(found, pa.list_(pa.float64())), pa.array(fitting, pa.list_(pa.bool_()))]
        return pa.StructArray.from_arrays(columns, names=["scores", "fits"])

    return evidence


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)) - 1


def _counts(votes: DataFrame, column: str, size: int) -> DataFrame:
    """Per value of ``column``: how many documents look like each language."""
    each = [F.sum((F.col("vote") == k).cast("double")) for k in range(size)]
    return votes.where(F.col(column).isNotNull() & F.col("vote").isNotNull()).groupBy(column).agg(F.array(*each).alias("n"))


def _trust(votes: DataFrame, column: str, totals: list[float]) -> DataFrame:
    """Log-likelihood of each value of ``column`` in each language: a language
    uses a value as often as its documents do, smoothed by the value's own share."""
    everything = sum(totals) or 1.0
    counts = _counts(votes, column, len(totals))
    share = F.aggregate("n", F.lit(0.0), lambda one, other: one + other) / everything
    of = F.array(*map(F.lit, totals))
    likelihood = F.zip_with("n", of, lambda n, total: F.log((n + share * PRIOR_WEIGHT) / (total + PRIOR_WEIGHT)))
    return settle(counts.select(F.col(column).alias(f"{column}_value"), likelihood.alias(f"{column}_trust")), "languages")


def _host_priors(votes: DataFrame, totals: list[float]) -> DataFrame:
    """Log-probability of each language on each host, smoothed by its domain,
    which is smoothed by the corpus."""
    everything = sum(totals) or 1.0
    corpus = F.array(*(F.lit((one + 1) / (everything + len(totals))) for one in totals))

    def smoothed(n: Column, wider: Column) -> Column:
        own = F.aggregate(n, F.lit(0.0), lambda one, other: one + other)
        return F.zip_with(n, wider, lambda one, prior: (one + prior * PRIOR_WEIGHT) / (own + PRIOR_WEIGHT))

    domains = settle(
        _counts(votes, "domain", len(totals)).select("domain", smoothed(F.col("n"), corpus).alias("wider")), "languages"
    )
    hosts = _counts(votes, "host", len(totals)).withColumn("domain", domain_of(F.col("host")))
    prior = F.transform(smoothed(F.col("n"), F.col("wider")), lambda one: F.log(one))
    return settle(
        hosts.join(domains, "domain").select(F.col("host").alias("host_value"), prior.alias("host_trust")), "languages"
    )


def domain_of(host: Column) -> Column:
    """The last two labels of a host name."""
    return F.substring_index(host, ".", -2)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: Column,
    declared: Column,
    host: Column,
    least_confidence: float = 0.5,
) -> DataFrame:
    """``docs`` with ``language`` (NULL if undecided), ``confidence`` (its
    probability), ``text_language`` (by the text alone) and ``accepted``.

    ``declared`` is the language that the document's markup or record claims and
    ``host`` where it comes from; either may be NULL and then tells nothing, like
    a value that no document with letters has. The address suffix is the last
    label of a host with several. A document is undecided, and not accepted, if
    its text has no letters (NULL and empty ones too), no language reaches
    ``least_confidence``, or the text is much less likely in the best one than
    the texts that the model learned it from: it is in another language, or in
    none. Such texts tell nothing about their host. Of equally likely languages the first by name is
    taken. Columns of ``docs`` with the names of results are replaced; a model
    without languages decides nothing.
    """
    results = ("language", "confidence", "text_language", "accepted")
    kept = [name for name in docs.columns if name not in results]
    names = F.array(*map(F.lit, model.languages)) if model.languages else F.array().cast("array<string>")
    row = F.struct(*(docs[name] for name in kept))
    suffix = F.when(F.contains(host, F.lit(".")), F.lower(F.substring_index(host, ".", -1)))
    scored = docs.select(
        row.alias("row"),
        F.lower(declared.cast("string")).alias("declared"),
        host.cast("string").alias("host"),
        suffix.alias("suffix"),
        _text_evidence(model)(text).alias("found"),
    ).select("row", "declared", "host", "suffix", "found.scores", "found.fits")
    vote = _best(F.col("scores"))
    votes = settle(
        scored.select("declared", "host", domain_of(F.col("host")).alias("domain"), "suffix", F.when(F.get("fits", vote.cast("int")), vote).alias("vote")),
        "language-votes",
    )
    by_vote = {one["vote"]: float(one["count"]) for one in votes.groupBy("vote").count().collect()}
    totals = [by_vote.get(k, 0.0) for k in range(len(model.languages))]
    joined, evidence = scored, F.col("scores")
    if model.languages:
        tables = {name: _trust(votes, name, totals) for name in ("declared", "suffix")} | {"host": _host_priors(votes, totals)}
        for name, table in tables.items():
            joined = joined.join(table, F.col(name) == F.col(f"{name}_value"), "left")
            known = F.coalesce(f"{name}_trust", F.array(*[F.lit(0.0)] * len(totals)))
            evidence = F.zip_with(evidence, known, lambda one, other: one + other)
    weighed = joined.select("row", "fits", vote.alias("vote"), evidence.alias("evidence"))
    best = F.array_max("evidence")
    spread = F.aggregate("evidence", F.lit(0.0), lambda total, one: total + F.exp(one - F.array_max("evidence")))
    place = (F.array_position("evidence", best) - 1).cast("int")
    decided = weighed.select(
        "row",
        (1 / spread).alias("confidence"),
        F.get(names, place).alias("chosen"),
        F.get("fits", place).alias("fits"),
        F.get(names, F.col("vote").cast("int")).alias("by_text"),
    )
    accepted = F.coalesce(F.col("chosen").isNotNull() & F.col("fits") & (F.col("confidence") >= least_confidence), F.lit(False))
    return decided.select(
        *(F.col("row").getField(name).alias(name) for name in kept),
        F.when(accepted, F.col("chosen")).alias("language"),
        "confidence",
        F.col("by_text").alias("text_language"),
        accepted.alias("accepted"),
    )


def page_evidence(html: Column, url: Column) -> tuple[Column, Column, Column]:
    """Text, declared language and host of a web page. Scripts, styles and
    markup are no text; of a declared ``en-GB``, ``en`` counts."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract(html, r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    host = F.regexp_extract(url, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    return text, F.nullif(declared, F.lit("")), F.nullif(F.lower(host), F.lit(""))
