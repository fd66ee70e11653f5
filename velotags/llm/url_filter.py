"""Judge urls by rules for hosts and paths, and by two character language models.

Where no rule fits, a url is compared with accepted and rejected ones: a
variable-order Markov model of each gives its log-likelihood, and their
difference per character decides. Urls whose host holds a telling word are the
rejected examples, those without one the accepted; the models then also know
look-alikes that no list names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotags.llm.words import mix_bits, text_slices

SLOTS = 1 << 21  # for the counts of strings, so a model's size is bounded
LEVELS = 1000  # steps of the threshold to 1
ORDER = 5  # characters of context
ACCEPTED_LOSS = 0.002  # share of accepted urls that the threshold may block

# Words that mark hosts of gambling, adult, drug-selling, link-spam and tracking sites.
TELLING_WORDS = (
    "casino poker slots jackpot betting bets bet gambling adult porn sex xxx escort pills viagra cialis pharmacy "
    "spam clickbait malware phishing warez torrent crack ads adserver track tracker tracking payday loans"
).split()


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for urls without ``://``."""
    rest = F.coalesce(F.get(F.split(F.col(url), "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def match_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest fitting rule as struct (rule, verdict), or null, from columns host and path."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), "host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _slots(strings: np.ndarray) -> np.ndarray:
    return (mix_bits(strings) & np.uint64(SLOTS - 1)).view(np.int64)


class Characters(NamedTuple):
    """The characters of several texts, each text between a mark for its start and one for its end."""

    codes: np.ndarray
    place: np.ndarray  # in its text, from 0 for the start mark
    starts: np.ndarray
    steps: np.ndarray  # characters of each text, with the end mark

    @classmethod
    def read(cls, texts: list[str]) -> Characters:
        codes = np.frombuffer("".join(f"\x02{t}\x03" for t in texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.array([len(t) + 2 for t in texts], np.int64)
        starts = np.cumsum(sizes) - sizes
        return cls(codes, np.arange(len(codes)) - np.repeat(starts, sizes), starts, sizes - 1)

    def contexts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each order: which characters have so many before them, the hashes of these, and with the character."""
        context = np.zeros(len(self.codes), np.uint64)
        for order in range(ORDER + 1):
            continued = context * np.uint64(0x9E3779B97F4A7C15) + self.codes
            yield self.place >= max(order, 1), context, continued
            context = np.roll(continued, 1)


class Counts(NamedTuple):
    """How often strings occur, and with how many different followers, by slots of their hashes."""

    slots: np.ndarray
    n: np.ndarray
    followers: np.ndarray

    def of(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = _slots(strings)
        at = np.searchsorted(self.slots, slots)
        found = self.slots[at] == slots
        return np.where(found, self.n[at], 0), np.where(found, self.followers[at], 0)


class MarkovModel(NamedTuple):
    """Character probabilities of all orders up to ORDER, smoothed into each other.

    A context seen n times with d different followers leaves d / (n + d) to the next shorter context.
    """

    contexts: Counts
    continued: Counts  # contexts with the character behind them

    def log_likelihood(self, texts: Characters, learnt: np.ndarray) -> np.ndarray:
        """Of each text; the ones that the model has ``learnt`` are judged as if it had not, so none vouches for itself."""
        own = np.repeat(learnt, texts.steps + 1).astype(np.int64)
        p = np.full(len(texts.codes), 1 / 256)
        for known, context, continued in texts.contexts():
            n, d = self.contexts.of(context[known])
            seen = np.minimum(self.continued.of(continued[known])[0], n)
            n, d, seen = (np.maximum(x - y, 0) for x, y in ((n, own[known]), (d, own[known] * (seen == 1)), (seen, own[known])))
            p[known] = np.where(n > 0, (seen + d * p[known]) / np.maximum(n + d, 1), p[known])
        return np.add.reduceat(np.where(texts.place > 0, np.log(p), 0.0), texts.starts)


class UrlModel(NamedTuple):
    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float

    def excess(self, texts: list[str], rejected: np.ndarray) -> np.ndarray:
        """How much likelier each text is among rejected urls, per character, if all others are known."""
        if not texts:
            return np.zeros(0)
        characters = Characters.read(texts)
        likelier = self.rejected.log_likelihood(characters, np.zeros(len(texts), bool)) - self.accepted.log_likelihood(characters, ~rejected)
        return likelier / characters.steps


def _spelling() -> Column:
    """What the models read: host and path with each run of digits as one 0."""
    return F.regexp_replace(F.concat("host", "path"), "[0-9]+", "0")


def _telling() -> Column:
    return F.exists(F.split("host", "[^a-z]+"), lambda w: w.isin(TELLING_WORDS))


def _excess(model: UrlModel, text: Column, rejected: Column) -> Column:
    def rate(texts: pd.Series, rejected: pd.Series) -> pd.Series:
        numbers, distinct = pd.factorize(texts)
        of_distinct = np.zeros(len(distinct), bool)
        of_distinct[numbers] = rejected
        return pd.Series(model.excess(list(distinct), of_distinct)[numbers])

    return F.pandas_udf(rate, "double")(text, rejected)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts of all characters, each with its string up to and with that character."""
    for batch in text_slices(batches, "text", 1 << 20):
        characters = Characters.read(batch.column("text").to_pylist())
        rejected = np.repeat(batch.column("rejected").to_numpy(zero_copy_only=False), characters.steps + 1)
        for known, context, continued in characters.contexts():
            rows = pd.DataFrame({"rejected": rejected[known], "context": context[known].view(np.int64), "continued": continued[known].view(np.int64)})
            yield pa.RecordBatch.from_pandas(rows.value_counts().rename("n").reset_index(), preserve_index=False)


def _learn(examples: DataFrame) -> dict[bool, MarkovModel]:
    """A model of the accepted and one of the rejected ``examples`` (text, rejected), from all of them.

    Spark adds up the counts; only sums for at most SLOTS hashes of each kind reach the driver.
    """
    counted = examples.mapInArrow(_count_contexts, "rejected BOOLEAN, context LONG, continued LONG, n LONG")
    counted = counted.groupBy("rejected", "context", "continued").agg(F.sum("n").alias("n"))
    slot = F.pandas_udf(lambda s: pd.Series(_slots(s.to_numpy(np.int64).view(np.uint64))), "long")
    both = F.array(*(F.struct(F.lit(c == "context").alias("is_context"), F.col(c).alias("string"), "n") for c in ("context", "continued")))
    strings = counted.select("rejected", F.inline(both)).groupBy("rejected", "is_context", "string").agg(F.sum("n").alias("n"), F.count("*").alias("followers"))
    summed = strings.withColumn("slot", slot("string")).groupBy("rejected", "is_context", "slot")
    table = summed.agg(F.sum("n").alias("n"), F.sum("followers").alias("followers")).toPandas().sort_values("slot")

    def counts(rejected: bool, is_context: bool) -> Counts:
        rows = table[(table.rejected == rejected) & (table.is_context == is_context)]
        # The last slot stands for strings never seen.
        return Counts(*(np.append(rows[c].to_numpy(np.int64), last) for c, last in (("slot", SLOTS), ("n", 0), ("followers", 0))))

    return {rejected: MarkovModel(counts(rejected, True), counts(rejected, False)) for rejected in (False, True)}


def train_url_model(urls: DataFrame) -> UrlModel:
    """Learn from all distinct urls of ``urls`` (host, path).

    All of them also set the threshold, which is never above a rejected example. The telling
    words themselves are rejected examples too, so that model is never empty.
    """
    examples = urls.where("host <> ''").select(_spelling().alias("text"), _telling().alias("rejected")).distinct()
    words = urls.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, TELLING_WORDS))).alias("text"), F.lit(True).alias("rejected"))
    models = _learn(examples.unionByName(words))
    model = UrlModel(models[False], models[True], 0.0)
    rated = examples.select("rejected", _excess(model, F.col("text"), F.col("rejected")).alias("excess"))
    levels = rated.groupBy(F.floor(F.col("excess") * LEVELS).alias("level")).agg(
        F.count_if(~F.col("rejected")).alias("accepted"), F.min(F.when(F.col("rejected"), F.col("excess"))).alias("lowest")
    )
    levels = sorted(levels.collect(), reverse=True, key=lambda level: level.level)
    blocked = np.cumsum([level.accepted for level in levels])
    too_many = np.flatnonzero(blocked > ACCEPTED_LOSS * blocked[-1]) if levels else []
    highest = (levels[too_many[0]].level + 1) / LEVELS if len(too_many) else 0.0
    return model._replace(threshold=max(0.0, min([highest, *(level.lowest for level in levels if level.lowest is not None)])))


def filter_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, excess and verdict (allow or block); earlier columns of these names are replaced.

    A url without a host is allowed: nothing speaks against it.
    """
    host, path = split_url(url)
    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "excess", "verdict"}]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    model = train_url_model(parts)
    rated = parts.withColumns({"_match": match_rules(rules), "excess": _excess(model, _spelling(), _telling())})
    blocked = (F.col("host") != "") & (F.col("excess") >= model.threshold)
    verdict = F.coalesce("_match.verdict", F.when(blocked, "block").otherwise("allow"))
    return rated.select(*kept, "host", "path", F.col("_match.rule").alias("rule"), verdict.alias("verdict"), "excess")
