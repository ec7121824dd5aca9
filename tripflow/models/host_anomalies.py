"""Anomaly detection for hosts whose traffic does not look like human browsing.

Browsers fetch the images on the pages they open and rarely request missing resources. Crawlers
skip the images, and scanners generate many client errors. Server errors affect all hosts equally
and are not counted. A busy proxy is an outlier by volume only.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from tripflow.functions.times import SECONDS_PER_MINUTE, floor_timestamp
from tripflow.weblog.records import reply_bytes, status_code

# A host is flagged when it is at least this many standard deviations from the baseline.
ANOMALY_THRESHOLD = 4.0

_IMAGE_PATTERN = r"(?i)\.(?:gif|jpe?g|png|ico|svg|webp|xbm)(?:\?|\z)"
_SHARE_FEATURES = ("image_share", "error_share")
_VOLUME_FEATURES = ("active_minutes", "peak_requests", "peak_bytes")
_VOLUME_WEIGHT = 0.5

# A share's spread is estimated from hosts with at least this many requests, assuming normality.
_MIN_INFORMATIVE_REQUESTS = 10
_STDDEVS_PER_IQR = 1.349

# Lower bounds, so that small differences are never flagged however uniform the training hosts are.
_MIN_ARCSINE_STDDEV = 0.1
_MIN_LOG_STDDEV = 0.5


def host_behaviour(records: DataFrame) -> DataFrame:
    """Aggregate per-minute request, byte, image and error counts into one feature row per host."""
    per_minute = (
        records.where((col("hostname") != "") & col("resource").isNotNull())
        .groupBy("hostname", floor_timestamp(col("received_at"), SECONDS_PER_MINUTE))
        .agg(
            count("*").alias("requests"),
            F.sum(coalesce(reply_bytes().cast("double"), lit(0.0))).alias("bytes"),
            count_if(col("resource").rlike(_IMAGE_PATTERN)).alias("images"),
            count_if(status_code().between(400, 499)).alias("errors"),
        )
    )
    return per_minute.groupBy("hostname").agg(
        F.sum("requests").alias("request_count"),
        count("*").alias("active_minutes"),
        F.max("requests").alias("peak_requests"),
        F.max("bytes").alias("peak_bytes"),
        (F.sum("images") / F.sum("requests")).alias("image_share"),
        (F.sum("errors") / F.sum("requests")).alias("error_share"),
    )


def _arcsine_transform(share: Column) -> Column:
    """Stabilize the variance of a share of n requests at 1 / n, even near 0 or 1."""
    return 2 * asin(sqrt(share))


def _share_baseline(name: str) -> Column:
    """Return the mean share and its arcsine-scale variance between hosts, net of sampling noise.

    The spread is estimated from the interquartile range, so outliers cannot inflate it.
    """
    requests = col("request_count")
    is_informative = requests >= _MIN_INFORMATIVE_REQUESTS
    quartiles = percentile_approx(
        when(is_informative, _arcsine_transform(col(name))), [0.25, 0.75]
    )
    stddev = (get(quartiles, 1) - get(quartiles, 0)) / _STDDEVS_PER_IQR
    variance = stddev**2 - avg(when(is_informative, 1 / requests))
    return struct(
        zeroifnull(avg(name)), greatest(variance, lit(_MIN_ARCSINE_STDDEV**2))
    )


def _volume_baseline(name: str) -> Column:
    """Return the mean and variance of a volume feature on a log scale."""
    variance = greatest(var_pop(log1p(name)), lit(_MIN_LOG_STDDEV**2))
    return struct(zeroifnull(avg(log1p(name))), variance)


@dataclass(frozen=True)
class HostNorms:
    """The baseline mean and variance of each feature across hosts."""

    traits: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, hosts: DataFrame) -> "HostNorms":
        """Fit on `host_behaviour` output. Hosts are weighted equally, so no crawler dominates."""
        baselines = hosts.agg(
            *map(_share_baseline, _SHARE_FEATURES),
            *map(_volume_baseline, _VOLUME_FEATURES)
        ).first()
        return cls(dict(zip(_SHARE_FEATURES + _VOLUME_FEATURES, map(tuple, baselines))))

    def _share_deviation(self, name: str) -> Column:
        """Return a share's z-score, adding sampling variance since low request counts are noisy."""
        mean, variance = self.traits[name]
        stddev = sqrt(variance + 1 / col("request_count"))
        return (_arcsine_transform(col(name)) - _arcsine_transform(lit(mean))) / stddev

    def _volume_deviation(self, name: str) -> Column:
        mean, variance = self.traits[name]
        return (log1p(name) - mean) / variance**0.5

    def score(self, hosts: DataFrame) -> DataFrame:
        """Add `anomaly_score` and a `verdict`: 'scanner', 'crawler', 'heavy' or 'normal'."""
        error_z = self._share_deviation("error_share")
        low_image_z = -self._share_deviation("image_share")
        volume_z = greatest(*map(self._volume_deviation, _VOLUME_FEATURES))
        signals = (error_z, low_image_z, _VOLUME_WEIGHT * volume_z)
        score = sqrt(
            reduce(add, (F.pow(greatest(signal, lit(0.0)), 2) for signal in signals))
        )
        verdict = (
            when(error_z >= ANOMALY_THRESHOLD, "scanner")
            .when(low_image_z >= ANOMALY_THRESHOLD, "crawler")
            .when(volume_z >= ANOMALY_THRESHOLD, "heavy")
            .otherwise("normal")
        )
        return hosts.withColumns({"anomaly_score": score, "verdict": verdict})
