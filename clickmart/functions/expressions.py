"""Column expressions shared by the staging tables and the marts.

All helpers return built-in Spark column expressions, so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page types of the shop, in the order the classification rules test them.
PAGE_MAIN = "main"
PAGE_PRODUCT_MAIN = "product_main"
PAGE_PRODUCT_PREFIX = "product_"
PAGE_PAYMENTS = "payments"

MICROS_PER_SECOND = 1_000_000


def is_event(col: Column | str, event_type: str) -> Column:
    """Exact, case-sensitive event-type match that is never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(event_type), F.lit(False))


def product_url_pattern(host: str) -> str:
    """Unanchored pattern for a product page of ``host``: host, '/product/', a digit."""
    return re.escape(host) + "/product/[0-9]"


def page_type(url: Column | str, host: str) -> Column:
    """Page type of a URL written without a scheme; the first rule that holds wins.

    ``host`` is the home page, ``host/product`` the product list, any URL
    containing ``host/product/<digit>`` a product page labelled with the third
    '/'-separated field, and everything else (NULL, foreign hosts, odd paths)
    counts as the payments page.
    """
    u = F.col(url) if isinstance(url, str) else url
    is_product = F.coalesce(u.rlike(product_url_pattern(host)), F.lit(False))
    return (
        F.when(u == F.lit(host), F.lit(PAGE_MAIN))
        .when(u == F.lit(host + "/product"), F.lit(PAGE_PRODUCT_MAIN))
        .when(is_product, F.concat(F.lit(PAGE_PRODUCT_PREFIX), F.split_part(u, F.lit("/"), F.lit(3))))
        .otherwise(F.lit(PAGE_PAYMENTS))
    )


def round2(numerator: Column, denominator: Column) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero to 2 places.

    Works on whole numbers (``numerator >= 0``, ``denominator > 0``) with
    decimal(38, 0) arithmetic, so sums of microseconds cannot overflow and no
    double rounding happens. NULL when the denominator is NULL or 0.
    """
    n = numerator.cast("decimal(38,0)")
    d = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    # Whole-number division: a decimal quotient would itself be rounded first.
    q = F.call_function("div", n * F.lit(200) + d, d * F.lit(2)).cast("decimal(38,0)")
    return (q / F.lit(100)).cast("decimal(20,2)")


def percent(count: Column, total: Column) -> Column:
    """``100 * count / total`` rounded half away from zero to 2 places, exactly."""
    return round2(count.cast("decimal(38,0)") * F.lit(100), total)


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, both wall-clock times without a zone.

    They are subtracted as they are, so the session's zone and its clock changes
    play no part.
    """
    span = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return (span.cast("interval second").cast("decimal(20,6)") * F.lit(MICROS_PER_SECOND)).cast("long")


def calendar_parts(ts: Column | str) -> list[Column]:
    """Month, day of month and hour of a timestamp as ints; NULL for NULL."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.month(t).cast("int").alias("month"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.hour(t).cast("int").alias("hour"),
    ]


def epoch_to_wall_clock(seconds: Column, tz: str = "UTC") -> Column:
    """Epoch seconds (double, fraction kept to the microsecond) to the
    wall-clock ``timestamp_ntz`` of zone ``tz``, independent of the session zone."""
    micros = F.round(seconds * F.lit(MICROS_PER_SECOND)).cast("long")
    utc_wall = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
