"""Allow or block URLs: host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from the labelled URLs of ``url_table``, not from the rules.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from .batches import add_columns

ship_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SIZES = (3, 4, 5)
BUCKETS = 1 << 15


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without it."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is a host, also for its subdomains, and the start of a path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def grams(url: str) -> list[int]:
    """Hashed character n-grams of ``host path`` (joined by a blank), host and path apart, each once."""
    host, _, path = url.partition(" ")
    found = set()
    for mark, part in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for n in SIZES:
            found.update(crc32((mark + part[i:i + n]).encode("utf-8", "surrogatepass")) % BUCKETS
                         for i in range(max(1, len(part) - n + 1)))
    return sorted(found)


def _flat(urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all URLs in a row, their owners, and weights that give each URL length one."""
    lists = [grams(u) for u in urls]
    sizes = np.array([len(x) for x in lists])
    return np.concatenate(lists), np.repeat(np.arange(len(urls)), sizes), np.repeat(1 / np.sqrt(sizes), sizes)


def train(urls: list[str], blocked: list[bool], rounds: int = 300, rate: float = 4.0, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the intercept) for ``host path`` strings; both classes weigh the same."""
    weights = np.zeros(BUCKETS + 1)
    if not urls:
        return weights
    bucket, owner, value = _flat(urls)
    y = np.array(blocked, float)
    share = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        z = np.bincount(owner, weights[bucket] * value, len(urls)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * share
        slope = np.append(np.bincount(bucket, error[owner] * value, BUCKETS), error.sum()) + decay * weights
        speed = 0.9 * speed - rate * slope
        weights += speed
    return weights


def judge_urls(pages: DataFrame, rules: dict[str, str], weights: np.ndarray, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row.

    The verdict is that of the longest fitting rule; without one a URL is blocked
    when the classifier's ``block_score`` exceeds one half. Null URLs and those
    without ``://`` have an empty host and path and are judged like any other.
    Rows are neither dropped nor merged; columns with the added names are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def compute(values: list) -> list:
        bucket, owner, value = _flat(values)
        z = np.bincount(owner, shared.value[bucket] * value, len(values)) + shared.value[-1]
        return [1 / (1 + np.exp(-np.clip(z, -30, 30)))]

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "block_score")]
    host, path = host_of(pages[url]), path_of(pages[url])
    parts = (pages.select(*kept, host.alias("host"), path.alias("path"))
             .withColumn("rule", match_rule(F.col("host"), F.col("path"), rules))
             .withColumn("__parts", F.concat_ws(" ", "host", "path")))
    scored = add_columns(parts, "__parts", "block_score double", compute, keep=kept + ["host", "path", "rule"])
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map()
    learned = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(*kept, "host", "path", "rule",
                         F.coalesce(F.try_element_at(verdicts, "rule") if rules else F.lit(None), learned).alias("verdict"),
                         "block_score")
