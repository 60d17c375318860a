"""Point-in-time filtering of captures against URL blocklists and allowlists.

Domains change owners and hacked sites get cleaned, so current lists misclassify old captures. The
lists' change log is converted to validity intervals, and each capture is joined to the intervals
that match its URL and contain its fetch time. Only built-in DataFrame functions are used.

The ``changes`` DataFrame has these columns:

- ``list_name``;
- ``pattern``: a domain, which also matches its subdomains, and an optional path, which also matches
  its subpaths (``example.com``, ``example.com/forum``);
- ``allows``: true for an allowlist entry, false or null for a blocklist entry;
- ``changed_at`` and ``listed``: when the entry changed, and whether it was added or removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    lag,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    to_date,
    transform,
    zeroifnull,
)

from shelfcast.llm.frames import store

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_ENTRY_KEY = ["list_name", "pattern", "allows"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return one row per ``[valid_from, valid_to)`` interval during which an entry is listed.

    A null bound is open-ended. Patterns are normalized, and changes with a null timestamp sort
    first. Adding a listed entry or removing an unlisted one is a no-op. If an entry is added and
    removed at the same timestamp, the removal takes precedence. Changes with no host or a null
    ``listed`` are ignored.
    """
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    states = (
        changes.filter((size(labels) > 0) & col("listed").isNotNull())
        .groupBy(
            "list_name",
            _format_pattern(labels, segments).alias("pattern"),
            coalesce("allows", lit(False)).alias("allows"),
            "changed_at",
        )
        .agg(bool_and("listed").alias("listed"))
    )
    # An entry may be reported many times. Drop consecutive duplicates within each day first so
    # that a hot key does not overload one task.
    entry_window = Window.partitionBy(*_ENTRY_KEY).orderBy("changed_at")
    for window in (
        entry_window.partitionBy(*_ENTRY_KEY, to_date("changed_at")),
        entry_window,
    ):
        is_unchanged = col("listed").eqNullSafe(lag("listed").over(window))
        states = states.withColumn("repeats", is_unchanged).filter(~col("repeats"))
    return (
        states.withColumn("valid_to", lead("changed_at").over(entry_window))
        .filter("listed")
        .select(*_ENTRY_KEY, col("changed_at").alias("valid_from"), "valid_to")
    )


def evaluate_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the list entries active as of its ``fetched_at``.

    Adds ``kept``, ``n_active`` (the number of active matches) and the top match's ``list_name``,
    ``pattern``, ``valid_from`` and ``valid_to``. The most specific entry takes precedence: most
    path segments, then most domain labels, then allow over block, then the greatest list name.

    Scheme, user, port, query, fragment and host case are ignored. A capture with a null or hostless
    ``url`` is marked as kept. One with a null ``fetched_at`` is matched against the currently
    listed entries. No rows are dropped, and duplicate rows get the same result.
    """
    intervals = store(build_validity_intervals(changes))
    pattern = col("pattern")
    n_labels = size(_host_labels(pattern))
    n_segments = size(_path_segments(pattern))
    max_depths = intervals.agg(
        zeroifnull(F.max(n_labels)), zeroifnull(F.max(n_segments))
    ).first()

    keyed = captures.select(
        struct("*").alias("row"), struct("url", "fetched_at").alias("key")
    )
    fetched_at = col("key.fetched_at")
    start = col("valid_from")
    end = col("valid_to")
    is_active = coalesce(start <= fetched_at, lit(True)) & (
        end.isNull() | (fetched_at < end)
    )
    entry = struct(n_segments, n_labels, "allows", "list_name", pattern, start, end)
    matches = store(
        keyed.select("key")
        .distinct()
        .withColumn(
            "pattern", explode(_candidate_patterns(col("key.url"), *max_depths))
        )
        .join(intervals, "pattern")
        .filter(is_active)
        .groupBy("key")
        .agg(F.max(entry).alias("entry"), count("*").alias("n_active"))
    )
    row = col("row").withField("kept", coalesce("entry.allows", lit(True)))
    row = row.withField("n_active", zeroifnull("n_active"))
    for name in ("list_name", "pattern", "valid_from", "valid_to"):
        row = row.withField(name, col("entry")[name])
    return keyed.join(matches, "key", "left").select(row.alias("row")).select("row.*")


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every pattern that matches a URL, up to the lists' maximum host and path depths."""

    def build_patterns(url_parts: Column) -> Column:
        labels = url_parts["labels"]
        segments = url_parts["segments"]
        host_depths = sequence(lit(0), least(array_size(labels), lit(max_labels)))
        path_depths = sequence(lit(0), least(array_size(segments), lit(max_segments)))
        return transform(
            array_remove(host_depths, 0),
            lambda n_labels: transform(
                path_depths,
                lambda n: _format_pattern(
                    F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n)
                ),
            ),
        )

    url = coalesce(url, lit(""))
    parsed_url = array(
        struct(_host_labels(url).alias("labels"), _path_segments(url).alias("segments"))
    )
    return flatten(flatten(transform(parsed_url, build_patterns)))
