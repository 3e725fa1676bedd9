"""Weather payloads of parallel daily arrays to temperature rows, id checks and the weather fact.

Each payload is parsed with an explicit JSON schema inside the JVM and zipped
into rows with ``inline(arrays_zip(...))``; cities are a small dimension,
joined by broadcast after a size check.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerpanel import schemas

log = logging.getLogger(__name__)

TEMPERATURE_ARRAYS = [("tmax_c", "temperature_2m_max"), ("tmin_c", "temperature_2m_min"),
                      ("tmean_c", "temperature_2m_mean")]


class NoUsableWeatherError(RuntimeError):
    """Every weather payload of a load was unusable."""


class CityMappingError(RuntimeError):
    """A proxy city names a state id or name that the state dimension does not hold."""


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct (city, fetched_at) with the parsed ``daily`` object and a ``reason`` when unusable."""
    rows = payloads.dropDuplicates(["city", "fetched_at"])
    parsed = rows.select("city", "fetched_at", F.from_json("payload", schemas.WEATHER_JSON).alias("_j"),
                         F.get_json_object("payload", "$").isNotNull().alias("_is_json"))
    daily = F.col("_j.daily")
    arrays = [daily["time"]] + [daily[src] for _, src in TEMPERATURE_ARRAYS]
    reason = F.when(~F.col("_is_json"), "payload is not JSON").when(daily.isNull(), "no daily object")
    for name, arr in zip(["time"] + [src for _, src in TEMPERATURE_ARRAYS], arrays):
        reason = reason.when(arr.isNull(), f"daily.{name} missing")
    same = F.lit(True)
    for arr in arrays[1:]:
        same = same & (F.size(arr) == F.size(arrays[0]))
    reason = reason.when(~same, "daily arrays differ in length")
    return parsed.select("city", "fetched_at", daily.alias("daily"), reason.alias("reason"))


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("city", "fetched_at", "reason")


def flatten_parsed(parsed: DataFrame, cities: DataFrame) -> DataFrame:
    """Usable payloads of known cities, one row per city and day; the latest fetch holding a day wins whole."""
    known = cities.select("city", "state_id", "state_name")
    usable = parsed.filter(F.col("reason").isNull()).join(known.select("city"), "city", "left_semi")
    zipped = usable.select("city", "fetched_at", F.inline(F.arrays_zip(
        F.col("daily.time").alias("time"),
        *[F.col(f"daily.{src}").alias(dst) for dst, src in TEMPERATURE_ARRAYS])))
    days = zipped.select("city", "fetched_at", F.try_to_date("time", "yyyy-MM-dd").alias("report_date"),
                         *[dst for dst, _ in TEMPERATURE_ARRAYS]).filter(F.col("report_date").isNotNull())
    temps = [dst for dst, _ in TEMPERATURE_ARRAYS]
    latest = (days.groupBy("city", "report_date")
              .agg(F.max_by(F.struct("fetched_at", *temps), F.col("fetched_at")).alias("_v"))
              .select("city", "report_date", *[F.col(f"_v.{c}").alias(c) for c in ["fetched_at", *temps]]))
    return latest.join(known, "city").select("report_date", "city", "state_id", "state_name", "fetched_at", *temps)


def flatten(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    return flatten_parsed(parse_payloads(payloads), cities)


def require_usable(parsed: DataFrame) -> None:
    """Log how many payloads are skipped for each reason; fail only when no payload at all is usable."""
    for row in quarantine(parsed).groupBy("reason").count().collect():
        log.warning("%s weather payloads skipped: %s", row["count"], row["reason"])
    if parsed.filter(F.col("reason").isNull()).limit(1).count() == 0:
        raise NoUsableWeatherError("no weather payload is usable")


def verify_id_mapping(cities: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Cities whose assumed state id is absent from the dimension or names another state there."""
    dim = dim_state.select("state_id", F.col("state_name").alias("dim_state_name"))
    joined = cities.select("city", "state_id", "state_name").join(dim, "state_id", "left")
    bad = F.col("dim_state_name").isNull() | (F.col("dim_state_name") != F.col("state_name"))
    return joined.filter(bad).select("city", F.col("state_id").cast("bigint"), "state_name", "dim_state_name")


def weather_rows(flat: DataFrame, cities: DataFrame, dim_state: DataFrame, strict: bool = True,
                 since=None, loaded_at=None) -> DataFrame:
    """``fact_weather_daily`` rows: one per (report_date, state_id), later fetch then smaller city winning.

    With ``strict`` any mismatched city raises before anything is produced;
    otherwise mismatched cities are left out.
    """
    mismatched = verify_id_mapping(cities, dim_state)
    if strict:
        bad = mismatched.limit(20).collect()
        if bad:
            raise CityMappingError(f"{mismatched.count()} proxy cities with a wrong state id or name, among them "
                                   + ", ".join(f"{r['city']} ({r['state_id']}, {r['state_name']!r})" for r in bad))
    if since is not None:
        flat = flat.filter(F.col("report_date") >= F.lit(str(since)).cast("date"))
    good = flat.join(mismatched.select("city"), "city", "left_anti")
    temps = [dst for dst, _ in TEMPERATURE_ARRAYS]
    # Latest fetch first, then the smaller city name: the least (-fetch time, city).
    order = F.struct((-F.unix_micros("fetched_at")).alias("_t"), F.col("city"))
    winner = (good.groupBy("report_date", "state_id")
              .agg(F.min_by(F.struct(*temps), order).alias("_v"))
              .select("report_date", F.col("state_id").cast("bigint"), *[F.col(f"_v.{t}").alias(t) for t in temps]))
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return winner.withColumn("loaded_at", stamp)


def weather_demand_join(fact: DataFrame, weather_fact: DataFrame, dim_state: DataFrame,
                        state_name: str | None = None) -> DataFrame:
    """Energy and mean temperature of every state-day present in both facts.

    With ``state_name`` the join is restricted to that state, which must
    resolve to exactly one id.
    """
    names = dim_state.select("state_id", "state_name")
    if state_name is not None:
        names = names.filter(F.col("state_name") == state_name)
        ids = names.select("state_id").distinct().limit(2).collect()
        if len(ids) != 1:
            raise ValueError(f"state {state_name!r} resolves to {len(ids)} ids")
    joined = (fact.select("report_date", "state_id", "energy_met_mu")
              .join(weather_fact.select("report_date", "state_id", "tmean_c"), ["report_date", "state_id"])
              .join(names, "state_id"))
    return joined.select("report_date", F.col("state_id").cast("bigint"), "state_name",
                         F.col("energy_met_mu").cast("double"), F.col("tmean_c").cast("double"))
