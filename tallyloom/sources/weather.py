"""Fixed-width surface observation records.

Zero-based character positions used here:

=========  ===========================================
[4, 15)    station id (both id fields, kept as text)
[15, 23)   observation date ``yyyyMMdd``
[23, 27)   observation time ``HHmm``, UTC
[28, 34)   latitude, sign and five digits, thousandths of a degree
[34, 41)   longitude, sign and six digits, thousandths of a degree
[87, 92)   air temperature, sign and four digits, tenths of °C;
           ``+9999`` means missing
[92, 93)   quality code of the temperature
=========  ===========================================

Temperatures stay in tenths of a degree.  Anything missing or malformed
turns into null rather than failing the job; :func:`weather_quarantine`
lists the records that cannot yield a reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import fixed_width

# Quality codes of trustworthy temperature readings.
ACCEPTED_QUALITY = ("0", "1", "4", "5", "9")

_YEAR = r"^[0-9]{4}$"
_SIGNED_TEMPERATURE = r"^[+-][0-9]{4}$"
_DATE_TIME = r"^[0-9]{12}$"
MISSING_TEMPERATURE_TEXT = "+9999"

READING_COLUMNS = (
    "path", "line_no", "station", "observed_at", "received_at", "year", "temperature", "quality",
)


def station(line: Column) -> Column:
    return fixed_width(line, 4, 15)


def year(line: Column) -> Column:
    text = fixed_width(line, 15, 19)
    return F.when(text.rlike(_YEAR), text.cast("int"))


def observed_at(line: Column) -> Column:
    """UTC timestamp from [15, 23) and [23, 27); null unless a valid date and time."""
    text = fixed_width(line, 15, 27)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(_DATE_TIME),
        F.try_make_timestamp(
            part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0), F.lit("UTC")
        ),
    )


def temperature_text(line: Column) -> Column:
    return fixed_width(line, 87, 92)


def temperature(line: Column) -> Column:
    """Signed tenths of °C, or null when missing (+9999), short or malformed."""
    text = temperature_text(line)
    magnitude = F.substring(text, 2, 4).cast("int")
    value = F.when(F.substring(text, 1, 1) == F.lit("-"), -magnitude).otherwise(magnitude)
    return F.when(text.rlike(_SIGNED_TEMPERATURE) & (text != F.lit(MISSING_TEMPERATURE_TEXT)), value)


def quality(line: Column) -> Column:
    return fixed_width(line, 92, 93)


def is_accepted(quality_col: Column) -> Column:
    return quality_col.isin(*ACCEPTED_QUALITY)


def non_empty(lines: DataFrame) -> DataFrame:
    return lines.where(F.length("line") > 0)


def reading_columns(line: Column) -> list[Column]:
    """The typed reading columns of a record, in table order."""
    return [
        F.col("path"),
        F.col("line_no"),
        station(line).alias("station"),
        observed_at(line).alias("observed_at"),
        F.col("received_at"),
        year(line).alias("year"),
        temperature(line).alias("temperature"),
        quality(line).alias("quality"),
    ]


def parse_weather_lines(
    lines: DataFrame,
    *wanted: str,
    dedupe: bool = True,
    missing_flag: bool = False,
    keep_empty: bool = False,
    bad_lines: bool = False,
) -> DataFrame:
    """Typed readings, one per ``(path, line_no)`` of a non-empty line.

    Records are parsed first and de-duplicated afterwards: copies of a line
    are identical, so their typed rows are too, and the shuffle then moves
    a few dozen bytes per reading instead of records that may carry
    thousands of characters of additional data.  ``dedupe=False`` keeps
    re-delivered copies; use it when the consumer is insensitive to them (a
    minimum or maximum) to avoid the shuffle altogether.  With ``wanted``
    columns, only these are parsed and shuffled besides the keys.  With
    ``missing_flag`` a boolean ``missing_text`` column marks temperature
    fields reading ``+9999``.  With ``keep_empty`` an empty line gives a row too,
    without any field.  With ``bad_lines`` a ``line`` column holds the text of
    records that cannot yield a reading; it is null for good ones.
    """
    line = F.col("line")
    columns = reading_columns(line)
    if missing_flag:
        columns.append(
            F.coalesce(temperature_text(line) == F.lit(MISSING_TEMPERATURE_TEXT), F.lit(False)).alias("missing_text")
        )
        wanted = wanted and (*wanted, "missing_text")
    if bad_lines:
        bad = line.isNull() | weather_reason(line).isNotNull()
        columns.append(F.when(bad, F.coalesce(line, F.lit(""))).alias("line"))
        wanted = wanted and (*wanted, "line")
    parsed = (lines if keep_empty else non_empty(lines)).select(*columns)
    if wanted:
        parsed = parsed.select("path", "line_no", *wanted)
    return parsed.distinct() if dedupe else parsed


def signed_number(line: Column, start: int, end: int, most: int) -> Column:
    """A sign and digits in [start, end), null if malformed or further than ``most`` from zero."""
    text = fixed_width(line, start, end)
    value = F.when(text.rlike(rf"^[+-][0-9]{{{end - start - 1}}}$"), text.cast("int"))
    return F.when(F.abs(value) <= most, value)


def station_positions(lines: DataFrame) -> DataFrame:
    """``station, latitude, longitude`` as last reported, in thousandths of a degree."""
    line = F.col("line")
    placed = lines.select(
        "path", "line_no", station(line).alias("station"), observed_at(line).alias("observed_at"),
        signed_number(line, 28, 34, 90_000).alias("latitude"), signed_number(line, 34, 41, 180_000).alias("longitude"),
    ).where("station IS NOT NULL AND observed_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    latest = F.max_by(F.struct("latitude", "longitude"), F.struct("observed_at", "path", "line_no"))
    return placed.groupBy("station").agg(latest.alias("place")).select("station", "place.latitude", "place.longitude")


def weather_reason(line: Column) -> Column:
    """First reason a record cannot yield a reading, or null for a good one."""
    return (
        F.when(F.length(line) < 93, "short")
        .when(~F.substring(line, 16, 4).rlike(_YEAR), "bad_year")
        .when(~F.substring(line, 88, 5).rlike(_SIGNED_TEMPERATURE), "bad_temperature")
    )


def weather_quarantine(lines: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Records that cannot yield a reading: ``path, line_no, line, reason``.

    Bad records are selected before copies are collapsed, so only they are
    shuffled.
    """
    bad = (
        non_empty(lines)
        .select("path", "line_no", "line", weather_reason(F.col("line")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return bad.distinct() if dedupe else bad
