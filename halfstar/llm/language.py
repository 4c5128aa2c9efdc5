"""Identifies the language of web pages by Bayesian fusion of four kinds of evidence.

* The text: letter sequences, scored by a model trained on documents of known language.
* The language that the markup declares. How far to trust each declaration
  is learned from how often it agrees with the text.
* The address: its host, the domain above it and the address suffix. A host with few
  pages leans on its domain, that on its suffix, and that on all pages.

The priors are grouped sums of what the texts say over all pages. A page's own vote is
taken out before its host's prior is applied to it, so no evidence counts twice.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_parquet, text_or_empty
from halfstar.session import materialize

# Documents that the text model learns each language from.
FIT_ROWS = 1_000
BUCKETS = 1 << 16
# Evidence of one letter sequence counts this much, because neighbours overlap.
TEMPER = 0.2
# Pages that the level above counts for in a prior.
LEAN = 5.0
LEVELS = ("host", "domain", "suffix")

_NO_TEXT = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", re.I | re.S)
_DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]+)"


def sequence_hashes(text: str) -> np.ndarray:
    """Hashes of all three-byte sequences of the lower-case words of a text."""
    data = np.frombuffer((" " + " ".join(text.lower().split()) + " ").encode("utf-8", "surrogatepass"), np.uint8)
    data = data.astype(np.uint32)
    return (data[:-2] * 65_599 ^ data[1:-1] * 2_057 ^ data[2:] * 31) & (BUCKETS - 1)


@dataclass(frozen=True)
class TextModel:
    """Log likelihood of each letter sequence by language."""

    languages: list[str]
    scores: np.ndarray

    def posterior(self, text: str) -> np.ndarray:
        found = sequence_hashes(text)
        total = TEMPER * self.scores[found].sum(axis=0) if len(found) > 1 else np.zeros(len(self.languages))
        odds = np.exp(total - total.max())
        return odds / odds.sum()


def fit_text_model(documents: DataFrame, most: int = FIT_ROWS) -> TextModel:
    """Counts letter sequences of every language on at most about ``most`` documents of
    it, the same ones on each run; a language with fewer documents gives all. Documents
    without an id are left out. Counting happens in the tasks; the driver gets one
    row of at most ``BUCKETS`` counts per language."""
    known = documents.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    languages = sorted(r["lang"] for r in sizes.select("lang").collect())
    # one document for each remainder of a hash, so no language has to be sorted
    mixed = F.xxhash64("doc_id", F.lit(17))
    chosen = (known.join(F.broadcast(sizes), "lang")
              .groupBy("lang", F.when(F.col("n") > most, F.pmod(mixed, F.lit(most))).otherwise(mixed).alias("slot"))
              .agg(F.min("doc_id").alias("doc_id")))
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) if languages else F.lit(0)
    sample = (documents.select("doc_id", "lang", text_or_empty().alias("text"))
              .join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).withColumn("label", place))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for b in batches:
            for text, at in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                total[at - 1] += np.bincount(sequence_hashes(text), minlength=BUCKETS)
        language, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(total[language, bucket])],
                                         ["language", "bucket", "n"])
    counts = np.zeros((len(languages), BUCKETS))
    rows = (sample.select("text", "label").mapInArrow(count, "language long, bucket long, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts[rows["language"].to_numpy(np.int64), rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    smoothed = counts + 0.5
    return TextModel(languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.copy())


def address_levels(url: Column) -> dict[str, Column]:
    """Host, the domain above it, and the suffix of an address; empty if it has none."""
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    parts = F.split(host, r"\.")
    return {"host": host, "domain": F.array_join(F.slice(parts, F.greatest(F.lit(1), F.size(parts) - 2), 3), "."),
            "suffix": F.element_at(parts, -1)}


def identify(pages: DataFrame, model: TextModel) -> DataFrame:
    """(page_id, url, lang, probability, text_lang, declared), one row per row of ``pages``.

    Pages without text go by their declaration and address; without any evidence the
    most common language wins. Ties go to the first language by name. Unknown
    declarations and missing addresses are values like any other. With no language to
    choose from, ``lang`` is null.
    """
    languages = model.languages
    if not languages:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias(
            "probability"), F.lit(None).cast("string").alias("text_lang"), F.lit(None).cast("string").alias("declared"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [model.posterior(markup.unescape(_NO_TEXT.sub(" ", p))) for p in b.column(b.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array([f.tolist() for f in found], pa.list_(pa.float64()))],
                                             [*b.schema.names[:-1], "said"])
    page = F.coalesce(F.col("html").cast("string"), F.lit(""))
    narrow = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.lower(F.regexp_extract(page, _DECLARED, 1)).alias("declared"),
        *[c.alias(k) for k, c in address_levels(F.coalesce(F.col("url").cast("string"), F.lit(""))).items()], page.alias("html"))
    rows = materialize(narrow.mapInArrow(
        read, "page_id long, url string, declared string, host string, domain string, suffix string, said array<double>"), "pages")

    each = range(len(languages))
    said = [F.col("said")[k] for k in each]
    add_up = lambda name: F.array(*[F.sum(s) for s in said]).alias(name)
    combine = lambda a, b, f: F.zip_with(a, b, f)
    total = rows.agg(add_up("all")).first()["all"]
    votes = [v or 0.0 for v in total]
    overall = F.array(*[F.lit((v + 1) / (sum(votes) + len(votes))) for v in votes])

    # P(declared | language), from the texts of all pages
    trust = rows.groupBy("declared").agg(add_up("declared_votes"))
    # a host's own counts, from the most to the least particular
    fused = rows.join(trust, "declared")
    counts = rows.groupBy(*LEVELS).agg(add_up("host_votes"))
    for above in (["domain", "suffix"], ["suffix"]):
        column = f"{above[0]}_votes"
        sums = counts.groupBy(*above).agg(F.array(*[F.sum(F.col("host_votes")[k]) for k in each]).alias(column))
        counts = counts.join(sums, above)
    fused = fused.join(counts.drop("domain", "suffix"), "host")
    prior = overall
    for level in reversed(LEVELS):
        others = combine(F.col(f"{level}_votes"), F.col("said"), lambda all_, own: F.greatest(all_ - own, F.lit(0.0)))
        fused = fused.withColumn("_others", others).withColumn("_weight", F.aggregate("_others", F.lit(0.0), lambda a, v: a + v))
        fused = fused.withColumn(f"_{level}", combine("_others", prior, lambda n, p: (n + LEAN * p) / (F.col("_weight") + LEAN)))
        prior = F.col(f"_{level}")
    declared = F.array(*[(F.greatest(F.col("declared_votes")[k] - said[k], F.lit(0.0)) + 0.1) / (votes[k] + 1.0) for k in each])
    weights = F.array(*[(said[k] + 1e-9) * declared[k] * prior[k] for k in each])
    fused = fused.withColumn("_odds", weights).withColumn("_sum", F.aggregate("_odds", F.lit(0.0), lambda a, v: a + v))
    names = F.array(*map(F.lit, languages))
    first_best = lambda values: names[(F.array_position(values, F.array_max(values)) - 1).cast("int")]
    return fused.select("page_id", "url", first_best(F.col("_odds")).alias("lang"),
                        (F.array_max("_odds") / F.col("_sum")).alias("probability"),
                        first_best(F.col("said")).alias("text_lang"), "declared")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, from its text, markup and address."""
    return identify(read_parquet(spark, data_dir, "pages"), fit_text_model(read_parquet(spark, data_dir, "documents")))
