"""Labels, map styling and output documents for alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def subtype_or_type(subtype, type_) -> Column:
    """The subtype, or the type when the subtype is null or empty.

    A subtype of only spaces is kept as it is.
    """
    s = _col(subtype)
    return F.when(s.isNull() | (s == ""), _col(type_)).otherwise(s)


def upper_param(value: str) -> str:
    """Request parameters for types are matched upper-cased."""
    return value.upper()


def marker_title(subtype, type_, thumbs) -> Column:
    """Marker title '<subtype or type> - thumbs up: <n>'; a null count reads 'null'."""
    return F.concat(
        subtype_or_type(subtype, type_),
        F.lit(" - thumbs up: "),
        F.coalesce(_col(thumbs).cast("string"), F.lit("null")),
    )


def marker_class(type_, subtype) -> Column:
    """Live-map category of an alert, case-sensitive; null for other types."""
    t = _col(type_)
    label = subtype_or_type(subtype, type_)
    last_token = F.substring_index(label, "_", -1)
    construction = last_token == "CONSTRUCTION"
    return (
        F.when(t == "POLICE", F.lit("police"))
        .when(t == "ACCIDENT", F.lit("accident"))
        .when(t == "CHIT_CHAT", F.lit("chit_chat"))
        .when(t == "MISC", F.lit("hazard"))
        .when(t == "HAZARD", F.when(construction, F.lit("construction")).otherwise(F.lit("hazard")))
        .when(t == "ROAD_CLOSED", F.when(construction, F.lit("construction")).otherwise(F.lit("road_closed")))
        .when(
            t == "JAM",
            F.when(label == "JAM_HEAVY_TRAFFIC", F.lit("jam_heavy"))
            .when(label == "JAM_STAND_STILL_TRAFFIC", F.lit("jam_stand_still"))
            .otherwise(F.lit("jam_moderate")),
        )
    )


def impact_scale(thumbs) -> Column:
    """Radius of a live impact circle: thumbs-up count plus 10, null where that is no 32-bit number."""
    return F.try_add(_col(thumbs), F.lit(10))


_KEEP_NULLS = {"ignoreNullFields": "false"}


def feature_struct(thumbs, type_, subtype, lat, lng) -> Column:
    """A GeoJSON Point feature as a struct, longitude first."""
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            _col(thumbs).alias("numofthumbsup"),
            _col(type_).alias("type"),
            _col(subtype).alias("subtype"),
        ).alias("properties"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(_col(lng).cast("double"), _col(lat).cast("double")).alias("coordinates"),
        ).alias("geometry"),
    )


def to_json_keep_nulls(col) -> Column:
    return F.to_json(_col(col), _KEEP_NULLS)
