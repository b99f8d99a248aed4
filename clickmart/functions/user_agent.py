"""Browser-header parsing as ordered rule lists of built-in column expressions.

A header is reduced to a device class (``mobile``, ``tablet``, ``desktop``),
an OS family, a browser family and a readable summary
``device family / OS version / browser version``. Each family is chosen by
the first rule whose pattern matches; the version is read from the
pattern's capture groups and joined with dots. The rules are plain data, so
a deployment can replace or extend them without touching the operators.

Parsing is meant for *distinct* headers: callers reduce a log to its few
distinct headers, parse those, and join the result back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "Other"


@dataclass(frozen=True)
class Rule:
    """``family`` when ``pattern`` matches; capture groups give the version
    (or, for the device family, a model name appended to ``family``)."""

    pattern: str
    family: str
    groups: int = 0


# OS families, tested in order: iOS before Mac OS X, Android before Linux.
OS_RULES = [
    Rule(r"(?:iPhone|CPU) OS (\d+)_(\d+)(?:_(\d+))?", "iOS", 3),
    Rule(r"Android (\d+)(?:\.(\d+))?(?:\.(\d+))?", "Android", 3),
    Rule(r"Mac OS X (\d+)[_.](\d+)(?:[_.](\d+))?", "Mac OS X", 3),
    Rule(r"Windows NT 10\.0", "Windows 10"),
    Rule(r"Windows NT 6\.3", "Windows 8.1"),
    Rule(r"Windows NT 6\.2", "Windows 8"),
    Rule(r"Windows NT 6\.1", "Windows 7"),
    Rule(r"Windows NT 6\.0", "Windows Vista"),
    Rule(r"Windows NT 5\.1", "Windows XP"),
    Rule(r"Windows", "Windows"),
    Rule(r"CrOS", "Chrome OS"),
    Rule(r"Linux", "Linux"),
]

# Browser families, tested in order: browsers built on Chrome or Safari come
# before the engines whose tokens their headers also carry.
BROWSER_RULES = [
    Rule(r"Edg(?:e|A|iOS)?/(\d+)\.(\d+)(?:\.(\d+))?", "Edge", 3),
    Rule(r"SamsungBrowser/(\d+)\.(\d+)", "Samsung Internet", 2),
    Rule(r"CriOS/(\d+)\.(\d+)\.(\d+)", "Chrome Mobile iOS", 3),
    Rule(r"FxiOS/(\d+)\.(\d+)", "Firefox iOS", 2),
    Rule(r"OPR/(\d+)\.(\d+)\.(\d+)", "Opera", 3),
    Rule(r"Opera/.*Version/(\d+)\.(\d+)", "Opera", 2),
    Rule(r"MSIE (\d+)\.(\d+)", "IE", 2),
    Rule(r"Trident/7\.0.*rv:(\d+)\.(\d+)", "IE", 2),
    Rule(r"(?:Android|Mobile).*Firefox/(\d+)\.(\d+)", "Firefox Mobile", 2),
    Rule(r"Firefox/(\d+)\.(\d+)", "Firefox", 2),
    Rule(r"Chrome/(\d+)\.(\d+)\.(\d+)(?:\.\d+)? Mobile", "Chrome Mobile", 3),
    Rule(r"Chrome/(\d+)\.(\d+)\.(\d+)", "Chrome", 3),
    Rule(r"Version/(\d+)\.(\d+)(?:\.(\d+))?.*Mobile.*Safari/", "Mobile Safari", 3),
    Rule(r"Version/(\d+)\.(\d+)(?:\.(\d+))? .*Safari/", "Safari", 3),
]

# Device families for the summary, tested in order. A group, when present,
# is the model and is appended to the family ("Samsung SM-S918B").
CRAWLER_PATTERN = r"(?i)(?:^|[\s;(+])[\w.-]*(?:bot|crawler|spider|slurp)(?:[/\s;)]|$)"
DEVICE_RULES = [
    Rule(CRAWLER_PATTERN, "Spider"),
    Rule(r"iPad", "iPad"),
    Rule(r"iPhone", "iPhone"),
    Rule(r"Android [0-9.]+; (Pixel [0-9a-zA-Z ]+)\)", "", 1),
    Rule(r"Android [0-9.]+; (SM-[0-9A-Za-z]+)", "Samsung", 1),
    Rule(r"Android .*Mobile", "Generic Smartphone"),
    Rule(r"Android", "Generic Tablet"),
    Rule(r"Macintosh", "Mac"),
    Rule(r"Windows|X11|Linux|CrOS", "PC"),
]

# Device classes; mobile is tested before tablet and anything else is desktop.
MOBILE_PATTERN = r"iPhone|iPod|Android.*Mobile|Mobile.*Android|Windows Phone|BlackBerry|Opera Mini"
TABLET_PATTERN = r"iPad|Android|Kindle|Silk|PlayBook|Tablet"


def _version(header: Column, rule: Rule) -> Column:
    parts = [F.nullif(F.regexp_extract(header, rule.pattern, g), F.lit("")) for g in range(1, rule.groups + 1)]
    return F.concat_ws(".", *parts) if parts else F.lit("")


def _first_match(header: Column, rules: list[Rule], value) -> Column:
    """Chain of ``when`` over the rules; ``value(rule)`` gives the result."""
    expr = None
    for rule in rules:
        cond = header.rlike(rule.pattern)
        expr = F.when(cond, value(rule)) if expr is None else expr.when(cond, value(rule))
    return expr.otherwise(F.lit(OTHER))


def _with_version(family: str, version: Column) -> Column:
    return F.when(version == F.lit(""), F.lit(family)).otherwise(F.concat(F.lit(family + " "), version))


def os_family(header: Column, rules: list[Rule] | None = None) -> Column:
    """OS family name, ``Other`` when no rule matches."""
    return _first_match(header, rules or OS_RULES, lambda r: F.lit(r.family.split(" ")[0] if r.family.startswith("Windows") else r.family))


def os_label(header: Column, rules: list[Rule] | None = None) -> Column:
    """OS family with its version, as shown in the summary."""
    return _first_match(header, rules or OS_RULES, lambda r: _with_version(r.family, _version(header, r)))


def browser_family(header: Column, rules: list[Rule] | None = None) -> Column:
    return _first_match(header, rules or BROWSER_RULES, lambda r: F.lit(r.family))


def browser_label(header: Column, rules: list[Rule] | None = None) -> Column:
    return _first_match(header, rules or BROWSER_RULES, lambda r: _with_version(r.family, _version(header, r)))


def device_family(header: Column, rules: list[Rule] | None = None) -> Column:
    def value(rule: Rule) -> Column:
        if not rule.groups:
            return F.lit(rule.family)
        model = F.regexp_extract(header, rule.pattern, 1)
        return F.trim(F.concat(F.lit(rule.family + " "), model)) if rule.family else F.trim(model)

    return _first_match(header, rules or DEVICE_RULES, value)


def device_class(header: Column) -> Column:
    """``mobile``, else ``tablet``, else ``desktop``; mobile is tested first."""
    return (
        F.when(header.rlike(MOBILE_PATTERN), F.lit("mobile"))
        .when(header.rlike(TABLET_PATTERN), F.lit("tablet"))
        .otherwise(F.lit("desktop"))
    )


def parse_headers(
    headers: DataFrame,
    column: str = "user_agent",
    os_rules: list[Rule] | None = None,
    browser_rules: list[Rule] | None = None,
    device_rules: list[Rule] | None = None,
) -> DataFrame:
    """Add ``device``, ``os``, ``browser`` and ``summary`` to a table of headers.

    The rule lists default to the ones above and can be replaced. A NULL
    header is parsed as the empty header (desktop, Other, Other), and so is a
    crawler's, whatever phone or browser it names; its summary keeps what it names.
    """
    h = F.coalesce(F.col(column), F.lit(""))
    own = F.when(h.rlike(CRAWLER_PATTERN), F.lit("")).otherwise(h)
    return headers.select(
        F.col(column),
        device_class(own).alias("device"),
        os_family(own, os_rules).alias("os"),
        browser_family(own, browser_rules).alias("browser"),
        F.concat_ws(
            " / ", device_family(h, device_rules), os_label(h, os_rules), browser_label(h, browser_rules)
        ).alias("summary"),
    )
