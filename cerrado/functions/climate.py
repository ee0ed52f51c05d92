"""Column expressions for weather data: calendar, classes, unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather interpretation codes and their labels.
WMO_LABELS = {
    0: "Clear sky", 1: "Mainly clear", 2: "Partly cloudy", 3: "Overcast",
    45: "Fog", 48: "Icy fog",
    51: "Light drizzle", 53: "Moderate drizzle", 55: "Dense drizzle",
    61: "Slight rain", 63: "Moderate rain", 65: "Heavy rain",
    71: "Slight snow", 73: "Moderate snow", 75: "Heavy snow", 77: "Snow grains",
    80: "Slight showers", 81: "Moderate showers", 82: "Violent showers",
    85: "Slight snow showers", 86: "Heavy snow showers",
    95: "Thunderstorm", 96: "Thunderstorm with hail", 99: "Thunderstorm with heavy hail",
}

# Upper bounds (km/h, exclusive) of Beaufort forces 0 to 11; anything else is 12.
BEAUFORT_LIMITS = [1, 6, 12, 20, 29, 39, 50, 62, 75, 89, 103, 118]

# Rainfall classes in mm: 0 dry, below 5 light, below 20 moderate, below 50 heavy, else extreme.
PRECIPITATION_CLASSES = ["dry", "light", "moderate", "heavy", "extreme"]
# UV index levels: below 3 low, below 6 moderate, below 8 high, below 11 very_high, else extreme.
UV_RISK_LEVELS = ["low", "moderate", "high", "very_high", "extreme"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_columns(date) -> dict[str, Column]:
    """Year, month, day, quarter, ``YYYY-MM``, weekday (Sunday 0) and weekend flag."""
    d = _c(date)
    dow = F.dayofweek(d) - 1
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "year_month": F.date_format(d, "yyyy-MM"),
        "day_of_week": dow,
        "is_weekend": dow.isin(0, 6),
        "quarter": F.quarter(d),
    }


def precipitation_class(mm) -> Column:
    """Rain class; a NULL amount falls through to ``extreme``."""
    m = _c(mm)
    return (F.when(m == 0, "dry").when(m < 5, "light").when(m < 20, "moderate")
            .when(m < 50, "heavy").otherwise("extreme"))


def uv_risk_level(uv) -> Column:
    """UV risk level; a NULL index falls through to ``extreme``."""
    u = _c(uv)
    return (F.when(u < 3, "low").when(u < 6, "moderate").when(u < 8, "high")
            .when(u < 11, "very_high").otherwise("extreme"))


def beaufort(kmh) -> Column:
    """Beaufort force from wind speed in km/h; NULL gives 12."""
    k = _c(kmh)
    expr = None
    for force, limit in enumerate(BEAUFORT_LIMITS):
        expr = F.when(k < limit, F.lit(force)) if expr is None else expr.when(k < limit, F.lit(force))
    return expr.otherwise(F.lit(12))


def wmo_label(code) -> Column:
    """Label of a WMO weather code, ``Unknown`` for others and NULL."""
    pairs = []
    for k, v in WMO_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _c(code)), F.lit("Unknown"))


def to_fahrenheit(celsius) -> Column:
    """``c * 9/5 + 32`` in exact decimal arithmetic, rounded to 2 decimals."""
    c = _c(celsius).cast("decimal(10,4)")
    return F.round(c * F.lit(9).cast("decimal(2,0)") / F.lit(5).cast("decimal(2,0)") + F.lit(32), 2).cast("decimal(8,2)")


def daylight_hours(sunrise, sunset) -> Column:
    """Hours between sunrise and sunset, unrounded."""
    return (F.unix_micros(_c(sunset)) - F.unix_micros(_c(sunrise))) / F.lit(3_600_000_000.0)


def rounded_mean(col, digits: int, decimal_type: str | None = None) -> Column:
    """Mean of a decimal column skipping NULLs, computed exactly then rounded half away from zero.

    ``sum / count`` in decimal arithmetic keeps far more scale than ``avg``'s
    result type, so large groups round correctly.
    """
    c = _c(col)
    mean = F.sum(c) / F.count(c).cast("decimal(20,0)")
    out = F.round(mean, digits)
    return out.cast(decimal_type) if decimal_type else out


def rounded_double_mean(col, digits: int) -> Column:
    """Mean of a double column, rounded half away from zero, as a double."""
    return F.round(F.avg(_c(col)), digits)
