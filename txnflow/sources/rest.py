"""The transaction REST source: stored responses, envelopes, and fetching on executors.

A response is usable when its status is 200 and its body is JSON holding either
an object whose ``data`` member is an array or a bare array.  Elements that are
objects are validated as records; other elements are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json import is_object, parse_lenient, string_member
from txnflow.schema import RECORD_FIELDS
from txnflow.sources.records import validate_objects

PULL_KEYS = ["pull_id", "element_no", "landing_dt"]


def unwrapped(rest_pulls: DataFrame) -> DataFrame:
    """Successful pulls with their element array (null when the envelope is unusable)."""
    ok = rest_pulls.where(F.col("http_status") == 200)
    v = parse_lenient("body")
    staged = ok.select("pull_id", "landing_dt", v.alias("_v"))
    body = F.col("_v")
    data = F.try_variant_get(body, "$.data", "array<variant>")
    bare = F.try_variant_get(body, "$", "array<variant>")
    elements = F.when(is_object(body), data).otherwise(bare)
    return staged.select("pull_id", "landing_dt", elements.alias("_elements"))


def elements(rest_pulls: DataFrame) -> DataFrame:
    """Every element of every usable body, as the variant ``_e``."""
    usable = unwrapped(rest_pulls).where(F.col("_elements").isNotNull())
    exploded = usable.select("pull_id", "landing_dt", F.posexplode("_elements").alias("_pos", "_e"))
    return exploded.select(
        "pull_id", (F.col("_pos") + 1).cast("int").alias("element_no"), "landing_dt", "_e"
    )


def envelope_unwrap(rest_pulls: DataFrame) -> DataFrame:
    """One row per object element of every usable body: pull_id, element_no, transaction_id, element_json."""
    el = elements(rest_pulls).where(is_object(F.col("_e")))
    return el.select(
        "pull_id",
        "element_no",
        string_member(F.col("_e"), "transaction_id").alias("transaction_id"),
        F.to_json(F.col("_e")).alias("element_json"),
    )


def rest_checked(rest_pulls: DataFrame) -> DataFrame:
    """Every object element of every usable body with its rejection reason and coerced fields."""
    el = elements(rest_pulls).where(is_object(F.col("_e")))
    return validate_objects(el, "_e", PULL_KEYS)


def rest_source(rest_pulls: DataFrame) -> DataFrame:
    """Accepted records: pull_id, element_no, landing_dt and the eight coerced fields."""
    return rest_checked(rest_pulls).where(F.col("reason").isNull()).select(*PULL_KEYS, *RECORD_FIELDS)


def rest_rejects(rest_pulls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rejected pulls and elements: source 'api', ref (pull id), position, reason, missing_keys.

    ``keep`` names further columns of the input to carry along.
    """
    failed = rest_pulls.where(F.col("http_status") != 200).select(
        "pull_id", F.lit(None).cast("int").alias("position"), F.lit("http_error").alias("reason"), *keep
    )
    bad = unwrapped(rest_pulls).where(F.col("_elements").isNull()).select(
        "pull_id", F.lit(None).cast("int").alias("position"), F.lit("bad_envelope").alias("reason"), *keep
    )
    whole = failed.unionByName(bad).select(
        F.lit("api").alias("source"),
        F.col("pull_id").cast("string").alias("ref"),
        "position",
        "reason",
        F.lit(None).cast("array<string>").alias("missing_keys"),
        *keep,
    )
    elements = rest_checked(rest_pulls).where(F.col("reason").isNotNull()).select(
        F.lit("api").alias("source"),
        F.col("pull_id").cast("string").alias("ref"),
        F.col("element_no").alias("position"),
        "reason",
        "missing_keys",
        *keep,
    )
    return whole.unionByName(elements)


FETCH_SCHEMA = "url string, http_status int, body string, fetched_at timestamp, error string"


def fetch_urls(urls: DataFrame, url_col: str = "url", timeout_s: float = 10.0) -> DataFrame:
    """GET every URL once on the executors (no paging), keeping status, body and arrival time.

    Each task fetches the URLs of its own partition with the standard library's
    HTTP client; a failed request yields its status (or null) and the error text
    instead of failing the task, so the caller decides what an error means.
    Spread the URL table over partitions to fetch in parallel.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import datetime as dt
        import urllib.error
        import urllib.request

        for pdf in batches:
            out = []
            for url in pdf[url_col]:
                status, body, err = None, None, None
                try:
                    with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                        status = resp.status
                        body = resp.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as e:
                    status, err = e.code, str(e)
                except Exception as e:
                    err = f"{type(e).__name__}: {e}"
                out.append((url, status, body, dt.datetime.now(dt.timezone.utc), err))
            yield pd.DataFrame(out, columns=["url", "http_status", "body", "fetched_at", "error"])

    return urls.select(url_col).mapInPandas(fetch, FETCH_SCHEMA)
