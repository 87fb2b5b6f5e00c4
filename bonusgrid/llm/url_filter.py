"""URL filtering by rules and, where none fits, by character language models."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.llm.common import binary_values, slices, stored

ORDER = 6
SMOOTHING = 2.0
GROUP_URLS = 500
KINDS = ["rejected", "accepted"]


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``; else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _sequences(url: bytes) -> np.ndarray:
    """Every character of a URL and its end, each with the ``ORDER`` characters
    before it, as a number of one byte per character."""
    symbols = np.frombuffer(b"\0" * ORDER + url + b"\0", np.uint8).astype(np.int64)
    code = np.zeros(len(url) + 1, np.int64)
    for k in range(ORDER + 1):
        code = code << 8 | symbols[k: k + len(code)]
    return code


def _ending(code: Column, characters: int) -> Column:
    return code.bitwiseAND(F.lit((1 << 8 * characters) - 1))


def count_sequences(urls: DataFrame) -> DataFrame:
    """One row per distinct sequence of ``urls``, with its exact counts.

    ``urls`` has ``url`` (binary) and how often it was ``rejected`` and ``accepted``;
    sequences of URLs that were neither count 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [_sequences(u) for u in binary_values(batch.column(0))]
            codes, place = np.unique(np.concatenate(found), return_inverse=True)
            sums = [np.bincount(place, np.repeat(batch.column(k).to_numpy(), [len(f) for f in found]), len(codes))
                    for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(codes), *[pa.array(n.astype(np.int64)) for n in sums]],
                                             ["code", *KINDS])

    return _summed(urls.select("url", *KINDS).mapInArrow(count, "code long, rejected long, accepted long"), F.col("code"))


def _summed(counts: DataFrame, code: Column) -> DataFrame:
    return counts.groupBy(code.alias("code")).agg(*[F.sum(k).alias(k) for k in KINDS])


def _with_endings(counts: DataFrame, characters: int) -> DataFrame:
    """Adds the counts of all sequences that share the last 3, 4, ... characters.

    Rows are dealt out once, by the last three; longer endings lie within those.
    """
    lengths = range(3, characters)
    ends = counts.select("*", *[_ending(F.col("code"), n).alias(f"end_{n}") for n in lengths]).repartition("end_3")
    for n in reversed(lengths):
        same = Window.partitionBy(*[f"end_{k}" for k in range(3, n + 1)])
        ends = ends.select("*", *[F.sum(k).over(same).alias(f"{k}_{n}") for k in KINDS])
    return ends.select("code", *[F.col(k if n == characters else f"{k}_{n}").alias(f"{k}_{n}")
                                 for n in range(3, characters + 1) for k in KINDS])


def preferences(counts: DataFrame) -> DataFrame:
    """How much likelier the accepted model makes the last character of each
    sequence after those before it, in nats.

    Each class's model mixes the estimates of all context lengths: a longer context
    counts the more the oftener it was seen, and one never seen not at all. Counts of
    one and two characters are at most 65,536 and are sent to the tasks.
    """
    def pairs(code: Column) -> np.ndarray:
        sums, out = _summed(counts, _ending(code, 2)).toArrow(), np.zeros((2, 1 << 16))
        for kind, name in enumerate(KINDS):
            out[kind, sums.column("code").to_numpy()] = sums.column(name).to_numpy()
        return out

    seen, contexts = pairs(F.col("code")).reshape(2, 256, 256), pairs(F.shiftright("code", 8))
    single = seen.sum(axis=1, keepdims=True)
    likely = (single + SMOOTHING / 256) / (single.sum(axis=2, keepdims=True) + SMOOTHING)
    likely = (seen + SMOOTHING * likely) / (seen.sum(axis=2, keepdims=True) + SMOOTHING)
    short = counts.sparkSession.sparkContext.broadcast((likely.reshape(2, -1), contexts))

    def prefer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch.column("code").to_numpy()
            values = lambda name, n: np.stack([batch.column(f"{name}{k}_{n}").to_numpy() for k in KINDS])
            likely, before = short.value[0][:, code & 0xFFFF], short.value[1][:, code >> 8 & 0xFFFF]
            for length in range(2, ORDER + 1):
                if length > 2:
                    before = values("before_", length)
                likely = (values("", length + 1) + SMOOTHING * likely) / (before + SMOOTHING)
            rates = np.log(likely)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(rates[1] - rates[0])], ["code", "preference"])

    before = _with_endings(_summed(counts, F.shiftright("code", 8)), ORDER)
    before = before.select(F.col("code").alias("before"), *[F.col(c).alias(f"before_{c}") for c in before.columns[1:]])
    return _with_endings(counts, ORDER + 1).withColumn("before", F.shiftright("code", 8)).join(before, "before").drop(
        "before").mapInArrow(prefer, "code long, preference double")


def url_differences(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds to distinct ``urls`` the ``difference``: how much likelier the accepted
    model makes them, per character, in nats. ``counts`` has all their sequences.

    URLs are scored in groups of about ``GROUP_URLS``. A group asks once for each of
    its sequences, so one that all URLs share, as ``http://``, isn't joined per URL.
    """
    groups = urls.count() // GROUP_URLS + 1
    dealt = urls.withColumn("group", F.pmod(F.xxhash64("url"), F.lit(groups)))

    def ask(group: pa.Table) -> pa.Table:
        codes = np.unique(np.concatenate([_sequences(u) for u in binary_values(group.column("url"))]))
        return pa.table({"group": pa.array(np.full(len(codes), group.column("group")[0].as_py())), "code": codes})

    def score(group: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("code").to_numpy())
        codes, preference = known.column("code").to_numpy()[order], known.column("preference").to_numpy()[order]
        means = [preference[np.searchsorted(codes, _sequences(u))].mean() for u in binary_values(group.column("url"))]
        return group.drop_columns("group").append_column("difference", pa.array(means, pa.float64()))

    asked = dealt.select("group", "url").groupBy("group").applyInArrow(ask, "group long, code long")
    answered = asked.join(preferences(counts), "code").select("group", "code", "preference")
    return dealt.groupBy("group").cogroup(answered.groupBy("group")).applyInArrow(
        score, "url binary, rejected long, accepted long, difference double")


@dataclass(frozen=True)
class UrlModel:
    """Exact counts of both classes' character sequences, a table that grows with
    the URLs, and the calibrated border."""

    counts: DataFrame
    border: float = 0.0

    def difference(self, url: bytes) -> float:
        """How much likelier the accepted model makes the URL, per character, in nats."""
        one = self.counts.sparkSession.createDataFrame([(url, 0, 0)], "url binary, rejected long, accepted long")
        return url_differences(one, _summed(self.counts.union(count_sequences(one)), F.col("code"))).first()["difference"]


def _learn(urls: DataFrame) -> tuple[UrlModel, DataFrame]:
    """The model of all labelled rows of ``url`` and ``accepted``, and every distinct
    URL, labelled or not, with its ``difference``."""
    distinct = stored(urls.groupBy(F.col("url").cast("binary").alias("url")).agg(
        F.count_if(~F.col("accepted")).alias("rejected"), F.count_if("accepted").alias("accepted")), "urls")
    counts = stored(count_sequences(distinct), "url-sequences")
    judged = stored(url_differences(distinct, counts), "url-differences")
    sums = judged.agg(*[F.coalesce(F.sum(F.col(k) * F.pow("difference", F.lit(power))), F.lit(0.0))
                        for k in KINDS for power in range(3)]).first()
    if not (sums[0] and sums[3]):
        return UrlModel(counts), judged
    means = [sums[1] / sums[0], sums[4] / sums[3]]
    spreads = [max(square / n - mean**2, 0.0) ** 0.5 for n, square, mean in zip(sums[::3], sums[2::3], means)]
    share = spreads[0] / sum(spreads) if sum(spreads) else 0.5
    return UrlModel(counts, means[0] + share * (means[1] - means[0])), judged


def train(urls: DataFrame) -> UrlModel:
    """Learns from columns ``url`` and ``accepted`` (boolean), all rows of them.

    The border lies between both classes' mean differences, in proportion to their
    spread. Null URLs and labels are left out; with one class only, the border is 0.
    """
    return _learn(urls.where("url is not null and accepted is not null"))[0]


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` as structs in column ``page``, with ``host``, ``path``, the longest
    fitting ``rule`` (or null), the ``difference`` of the language models and the
    ``verdict``, ``allow`` or ``block``.

    URLs that a rule decides are what the models learn from; the models decide the
    others. A URL that is null or has no ``://`` has an empty host and path, and is
    left to the models as it is (null as empty).
    """
    url = F.coalesce("url", F.lit(""))
    model, judged = _learn(pages.select(url.alias("url"), (matching_rule(
        url_host(url), url_path(url), rules)["verdict"] == "allow").alias("accepted")))
    # The struct is made last, so that columns nobody reads aren't shuffled.
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    found = pages.withColumn("__url", url.cast("binary")).join(
        judged.select(F.col("url").alias("__url"), F.col("difference").alias("__difference")), "__url").withColumn(
        "__rule", matching_rule(host, path, rules))
    return found.select(
        F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"),
        F.col("__rule.name").alias("rule"), F.col("__difference").alias("difference"),
        F.coalesce("__rule.verdict", F.when(F.col("__difference") >= model.border, "allow").otherwise("block"))
        .alias("verdict"))
