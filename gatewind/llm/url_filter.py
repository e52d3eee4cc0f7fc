"""URL filtering with manual allow/block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path, so it generalizes to unseen
hosts. Classification is a single pass with no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from gatewind.llm import logistic
from gatewind.llm.arrays import expand_run_lengths, find_in_sorted, hash_windows
from gatewind.llm.logistic import SparseRows
from gatewind.llm.words import chunk_texts, or_empty

NUM_HASH_BUCKETS = 1 << 20
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_L2_PENALTY = 0.05
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/de/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A linear model holding the sorted hash buckets seen in training, their weights and a bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the probability that each URL should be blocked."""
        logits = np.full(len(hosts), self.bias)
        for chunk in chunk_texts(
            pc.binary_join_element_wise(hosts, paths, pa.scalar("", hosts.type)),
            _CHUNK_BYTES,
        ):
            features = _extract_features(
                hosts[chunk].to_pylist(), paths[chunk].to_pylist()
            )
            logits[chunk] += _select_buckets(features, self.buckets).times(self.weights)
        return pa.array(logistic.sigmoid(logits))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    host = regexp_extract(or_empty(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """Extract the path from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def read_labelled_urls(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read a CSV file with the header url,blocked. Defaults to the starter dataset bundled with the library.

    The starter dataset has synthetic gambling, pharmacy, adult, advertising, link farm and scam sites, plus benign
    sites, some with overlapping vocabulary. Labels from the target crawl will give better results.
    """
    if path:
        return spark.read.schema("url string, blocked boolean").csv(
            path, header=True, escape='"'
        )
    with resources.files(__package__).joinpath("labelled_urls.csv").open("rb") as file:
        return spark.createDataFrame(pyarrow.csv.read_csv(file))


def train(labelled_df: DataFrame, max_examples: int = 20_000) -> UrlModel:
    """Fit a model to at most ``max_examples`` distinct (url, blocked) rows, sampled by hash.

    Unlabelled rows are ignored. The empty URL is always added as allowed, so a model without labels blocks nothing.
    """
    columns = (
        extract_host("url").alias("host"),
        path_of("url").alias("path"),
        col("blocked").cast("boolean"),
    )
    distinct_df = labelled_df.select(*columns).dropna().distinct()
    sample = (
        distinct_df.orderBy(xxhash64("host", "path", "blocked"))
        .limit(max_examples)
        .collect()
    )
    hosts, paths, labels = zip(*sample, ("", "", False))
    features = _extract_features(hosts, paths)
    buckets = np.unique(features.columns)
    return UrlModel(
        buckets,
        *logistic.fit(
            _select_buckets(features, buckets),
            np.array(labels, float),
            lasso=0.0,
            ridge=_L2_PENALTY,
        ),
    )


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add host, path, rule, score and verdict (allow or block) columns to a DataFrame with a ``url`` column.

    The longest matching rule takes precedence, with ties going to block. If none matches, ``rule`` is null and URLs
    scoring at least ``threshold`` are blocked. A null or malformed URL is treated as having an empty host and path.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    names = [when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    return (
        pages_df.withColumns({"host": extract_host("url"), "path": path_of("url")})
        .withColumn("score", arrow_udf(model.scores, "double")(host, path))
        .withColumn("rule", coalesce(*names, lit(None).cast("string")))
        .withColumn(
            "verdict",
            coalesce(
                *verdicts, when(col("score") >= threshold, "block").otherwise("allow")
            ),
        )
    )


def _extract_features(hosts: Sequence[str], paths: Sequence[str]) -> SparseRows:
    """Hash host and path n-grams separately, normalizing each by length so that a long path cannot dominate."""
    rows, columns, values = [], [], []
    for seed, texts in enumerate((hosts, paths)):
        padded = [f"^{text.lower()}$" for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        text_lengths = np.array([len(text) for text in padded])
        for n in NGRAM_LENGTHS:
            text_ids, positions = expand_run_lengths(
                np.maximum(text_lengths - n + 1, 0)
            )
            rows.append(text_ids)
            columns.append(
                hash_windows(
                    code_points,
                    (np.cumsum(text_lengths) - text_lengths)[text_ids] + positions,
                    n,
                    seed,
                )
                % NUM_HASH_BUCKETS
            )
            values.append((len(NGRAM_LENGTHS) * text_lengths[text_ids]) ** -0.5)
    rows, columns, values = map(np.concatenate, (rows, columns, values))
    return SparseRows(
        rows, columns.astype(np.int64), values, (len(hosts), NUM_HASH_BUCKETS)
    )


def _select_buckets(features: SparseRows, buckets: np.ndarray) -> SparseRows:
    """Project the features onto the sorted ``buckets``, with one column per bucket."""
    in_buckets, columns = find_in_sorted(buckets, features.columns)
    return SparseRows(
        features.rows[in_buckets],
        columns,
        features.values[in_buckets],
        (features.shape[0], len(buckets)),
    )
