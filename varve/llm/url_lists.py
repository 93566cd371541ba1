"""Point-in-time URL filtering against blocklists and allowlists, using only built-in Spark functions.

Domains change owners and lists are corrected, so the current list would misclassify an old crawl. Timestamped list
entries are converted to validity intervals, and an as-of join finds those that contain a capture's fetch time.

The as-of join is a binned equi-join. Each interval is assigned to the one or two time bins (``cell``) that cover it, at
the bin size (``level``: 1, 16, 256, ... days) that fits its length, and a capture probes one bin per level. So a capture
has few candidate intervals however long an entry's history is, and a large site's captures can be spread across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.joins import lookup_join
from varve.storage import materialize

# In ascending precedence, which breaks ties between changes to one entry with the same timestamp.
ACTIONS = ("remove", "allow", "block")
ENTRY_KEY = ("list_name", "domain", "path")
MAX_DOMAIN_CHARS = 253

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?(\[[^\]/]*+\]|[^/\\?#:\s]*+)[^/\\?#]*+([^?#\s]*+)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the time intervals during which each list entry is active.

    ``entries`` has ``list_name``, ``pattern``, ``action`` and ``effective_at``. A pattern is a domain with an optional
    path, and also matches subdomains and subpaths. An action is ``block``, ``allow`` or ``remove``, and applies until
    the next one for the same list and pattern. Rows without a timestamp, a known action or a domain are ignored,
    duplicate rows count once, and a null list name is treated as an empty string.

    Returns ``list_name``, ``domain``, ``path``, ``action``, ``valid_from`` and ``valid_to``, which is exclusive and
    null for an open-ended interval.
    """
    precedence = F.array_position(F.lit(list(ACTIONS)), F.lower("action")).cast("int")
    parsed = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        F.regexp_replace(_extract_host("pattern"), r"^\*?\.", "").alias("domain"),
        F.array_join(_segments("pattern"), "/").alias("path"),
        F.col("effective_at").alias("valid_from"),
        F.trunc("effective_at", "month").alias("month"),
        precedence.alias("strength"),
    )
    valid_entries = parsed.dropna().filter(
        f"strength > 0 AND length(domain) BETWEEN 1 AND {MAX_DOMAIN_CHARS}"
    )
    changes = valid_entries.groupBy(*ENTRY_KEY, "month", "valid_from").agg(
        F.max("strength").alias("strength")
    )

    # To limit skew from an entry with many changes, find the next change within the month first, then across months.
    months = changes.groupBy(*ENTRY_KEY, "month").agg(
        F.min("valid_from").alias("first")
    )
    next_month_change = F.lead("first").over(
        Window.partitionBy(*ENTRY_KEY).orderBy("month")
    )
    next_by_month = months.select(*ENTRY_KEY, "month", next_month_change.alias("later"))
    next_in_month = F.lead("valid_from").over(
        Window.partitionBy(*ENTRY_KEY, "month").orderBy("valid_from")
    )
    periods = changes.withColumn("next", next_in_month).join(
        next_by_month, [*ENTRY_KEY, "month"]
    )
    action = F.element_at(F.lit(list(ACTIONS)), F.col("strength")).alias("action")
    intervals = periods.select(
        *ENTRY_KEY, action, "valid_from", F.coalesce("next", "later").alias("valid_to")
    )
    return intervals.filter("action != 'remove'")


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture (``url``, ``fetched_at``) against the ``entries`` that were active at its fetch time.

    The entry with the longest domain takes precedence, then the one with the longest path; ties go to ``allow`` over
    ``block``, then to the list name that sorts last. Adds ``blocked``, ``n_active`` and the best match's ``list_name``,
    ``pattern``, ``valid_from`` and ``valid_to``, replacing columns of these names. A capture without a URL, a host or a
    timestamp matches nothing and is not blocked. Duplicate rows are kept and get the same result. An empty list blocks
    nothing.
    """
    # Materialize so that Spark has size statistics and can broadcast the lists if they are under its threshold.
    interval_index = materialize(
        _index_intervals(build_validity_intervals(entries)), "intervals"
    )
    domain_index = interval_index.groupBy("domain").agg(
        F.expr("collect_set(struct(depth, level)) AS shelves")
    )

    capture_keys = captures.select("url", "fetched_at").dropna().distinct()
    with_host_labels = capture_keys.withColumn(
        "labels",
        F.split(F.right(_extract_host("url"), F.lit(MAX_DOMAIN_CHARS + 1)), r"\."),
    )
    suffixes_sql = "transform(labels, (label, skipped) -> array_join(slice(labels, skipped + 1, size(labels)), '.'))"
    by_domain = with_host_labels.selectExpr(
        "url", "fetched_at", f"explode({suffixes_sql}) AS domain"
    )
    domain_matches = lookup_join(by_domain, domain_index, "domain", how="inner").select(
        *by_domain.columns, F.inline("shelves")
    )
    probes = domain_matches.withColumns(
        {
            "path": F.array_join(F.slice(_segments("url"), 1, F.col("depth")), "/"),
            "cell": F.expr(f"shiftright({_epoch_day_sql('fetched_at')}, 4 * level)"),
        }
    )

    candidates = lookup_join(
        probes,
        interval_index,
        ["domain", "depth", "path", "level", "cell"],
        how="inner",
    )
    active = candidates.filter(
        "valid_from <= fetched_at AND (fetched_at < valid_to OR valid_to IS NULL)"
    )
    sort_key = "length(domain) AS reach, depth, action = 'allow' AS allows, list_name, domain, path, valid_from, valid_to"
    best_matches = active.groupBy("url", "fetched_at").agg(
        F.expr(f"max(struct({sort_key})) AS entry"), F.expr("count(*) AS n")
    )

    result_columns = {
        "blocked": "coalesce(NOT entry.allows, false)",
        "n_active": "coalesce(n, 0)",
        "list_name": "entry.list_name",
        "pattern": "entry.domain || IF(entry.depth > 0, '/', '') || entry.path",
        "valid_from": "entry.valid_from",
        "valid_to": "entry.valid_to",
    }
    packed_captures = captures.drop(*result_columns).select(
        "url", "fetched_at", F.struct("*").alias("row")
    )
    classified = lookup_join(packed_captures, best_matches, ["url", "fetched_at"])
    return classified.selectExpr(
        "row.*", *(f"{expr} AS {name}" for name, expr in result_columns.items())
    )


def _index_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per time bin (``cell``) it overlaps, with its ``level`` and path ``depth``."""
    start_day = _epoch_day_sql("valid_from")
    end_day = f"coalesce({_epoch_day_sql('valid_to')}, {2**31 - 1})"
    with_level = intervals.selectExpr(
        "*",
        "size(array_remove(split(path, '/'), '')) AS depth",
        f"int(ceil(log(16, {end_day} - {start_day} + 1))) AS level",
    )
    bins_sql = f"sequence(shiftright({start_day}, 4 * level), shiftright({end_day}, 4 * level))"
    return with_level.selectExpr("*", f"explode({bins_sql}) AS cell")


def _epoch_day_sql(timestamp_col: str) -> str:
    return f"bigint(unix_date(date({timestamp_col})))"


def _extract_host(url_col: str) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), F.lit("."))


def _segments(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.regexp_extract(url_col, _URL_PATTERN, 2), r"[/\\]"), ""
    )
